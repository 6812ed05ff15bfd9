"""Forecast daily transaction counts per category.

The smoothed model distributes a category's exponentially weighted weekly volume by its day-of-week seasonality,
which is shrunk toward the global seasonality for sparse categories. If a seasonal naive forecast (repeating the
last week) clearly performs better in a backtest, such as after a level shift, the category uses that instead.

The table is aggregated to counts per category and day up front, and all later steps use those counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_diff,
    date_sub,
    explode,
    expr,
    floor,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillgate.functions.times import truncate_to_day
from tillgate.operators.spend import select_distinct_rows
from tillgate.plans.workspace import materialize

_WEEKLY_DECAY = 0.9
_SEASONALITY_PRIOR_ROWS = 300
_MODEL_SWITCH_ERROR_RATIO = 0.7


def forecast_last_days(
    transactions: DataFrame, mcc_codes: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast the table's last ``horizon_days`` days from earlier rows, for every category in ``mcc_codes``.

    Returns one row per ``mcc`` and ``forecast_day``, with ``actual_rows``, ``forecast_rows`` and the baseline
    ``last_week_rows``: the count on the same weekday in the week before the forecast period.
    """
    daily_counts = materialize(
        select_distinct_rows(transactions, "mcc", truncate_to_day("date").alias("day"))
        .groupBy("mcc", "day")
        .count()
    )
    first_day, last_day = (
        lit(day).cast("date")
        for day in daily_counts.agg(F.min("day"), F.max("day")).first()
    )

    # Each trial forecasts `horizon_days` days from its start. Trial 1 is the backtest that ends where trial 0 begins.
    trial_start = date_sub(last_day, (col("trial") + 1) * horizon_days - 1)
    trials = explode(lit([0, 1]))
    categories = mcc_codes.select(col("mcc_code").alias("mcc"), trials.alias("trial"))
    history = (
        daily_counts.withColumn("trial", trials)
        .withColumn("age", date_diff(trial_start, "day"))
        .filter("age > 0")
    )
    weekday_forecasts = _forecast_by_weekday(
        history, categories, history_days=date_diff(trial_start, first_day)
    )

    exploded = weekday_forecasts.withColumn(
        "ahead", explode(sequence("weekday", lit(horizon_days + 6), lit(7)))
    )
    forecasts = exploded.filter(col("ahead") < horizon_days).withColumn(
        "day", date_add(trial_start, col("ahead"))
    )
    with_actuals = forecasts.join(daily_counts, ["mcc", "day"], "left").withColumn(
        "actual_rows", zeroifnull("count")
    )

    def backtest_error(forecast_col: str) -> Column:
        return F.sum(col("trial") * F.abs(col(forecast_col) - col("actual_rows"))).over(
            Window.partitionBy("mcc")
        )

    use_baseline = (
        backtest_error("last_week_rows")
        < backtest_error("smoothed_rows") * _MODEL_SWITCH_ERROR_RATIO
    )
    selected_forecast = (
        when(use_baseline, col("last_week_rows"))
        .otherwise(col("smoothed_rows"))
        .cast("double")
    )
    return (
        with_actuals.withColumn("forecast_rows", selected_forecast)
        .filter("trial = 0")
        .select(
            "mcc",
            col("day").alias("forecast_day"),
            "actual_rows",
            "forecast_rows",
            "last_week_rows",
        )
    )


def _forecast_by_weekday(
    history: DataFrame, categories: DataFrame, history_days: Column
) -> DataFrame:
    """Compute both models' forecasts per category, trial and ``weekday`` (offset from the trial's first day)."""
    weight = F.pow(lit(_WEEKLY_DECAY), expr("(age - 1) div 7"))
    weekday_counts = history.groupBy(
        "mcc", "trial", expr("pmod(-age, 7)").alias("weekday")
    ).agg(
        F.sum(col("count") * weight).alias("weighted"),
        expr("sum(if(age <= 7, count, 0))").alias("last_week_rows"),
    )
    grid = categories.withColumn("weekday", explode(lit(list(range(7)))))
    grid = grid.join(weekday_counts, ["mcc", "trial", "weekday"], "left").fillna(0)

    def weighted_total(*keys: str) -> Column:
        return F.sum("weighted").over(Window.partitionBy("trial", *keys))

    global_share = try_divide(weighted_total("weekday"), weighted_total())
    share = (col("weighted") + global_share * _SEASONALITY_PRIOR_ROWS) / (
        weighted_total("mcc") + _SEASONALITY_PRIOR_ROWS
    )
    effective_weeks = (1 - F.pow(lit(_WEEKLY_DECAY), history_days / 7)) / (
        1 - _WEEKLY_DECAY
    )
    mean = try_divide(weighted_total("mcc") * share, effective_weeks)
    # The median minimizes absolute error, and the median of a Poisson count is approximately mean + 1/3.
    return grid.withColumn("smoothed_rows", zeroifnull(floor(mean + 1 / 3)))


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the actual row count and the total absolute errors of the forecast and baseline."""
    return forecasts.selectExpr(
        "sum(actual_rows) AS actual_rows",
        "sum(abs(forecast_rows - actual_rows)) AS forecast_error",
        "sum(abs(last_week_rows - actual_rows)) AS last_week_error",
    )
