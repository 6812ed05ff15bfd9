"""Control totals and spending reports over the stored transactions.

Repeated loads left exact duplicates in the table, so every report here deduplicates its input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    nullif,
    size,
    trim,
    upper,
    when,
)

from tillgate.functions.times import truncate_to_day, truncate_to_month
from tillgate.functions.values import fingerprint, is_positive
from tillgate.operators.directory import with_category, with_merchant
from tillgate.plans.groups import mode_per_key, top_per_key
from tillgate.plans.joins import lookup_join
from tillgate.plans.quantiles import compute_medians
from tillgate.plans.workspace import materialize
from tillgate.schemas import STORED_COLUMNS

CHANNELS = ("chip", "swipe", "online")


def is_sale() -> Column:
    """Return whether a transaction has no errors and a finite, positive amount."""
    return isnull("errors") & is_positive("amount")


def normalized_channel() -> Column:
    """Return ``use_chip`` trimmed and lowercased."""
    return lower(trim("use_chip"))


def normalized_state() -> Column:
    """Return ``merchant_state`` trimmed and uppercased, or null if blank."""
    return nullif(upper(trim("merchant_state")), lit(""))


def select_distinct_rows(stored_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from each distinct stored row. The other columns are shuffled only as a fingerprint."""
    return (
        stored_df.select(*columns, fingerprint(STORED_COLUMNS).alias("_row"))
        .distinct()
        .drop("_row")
    )


def select_distinct_sales(stored_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and ``amount`` from each distinct sale."""
    return select_distinct_rows(stored_df.filter(is_sale()), *columns, "amount")


def compute_daily_totals(stored_df: DataFrame) -> DataFrame:
    """Compute row, error and sales totals per merchant and day, with per-channel and month-to-date sales amounts."""
    transactions = select_distinct_rows(
        stored_df,
        "merchant_id",
        truncate_to_day("date").alias("sale_day"),
        isnotnull("errors").alias("failed"),
        when(is_sale(), col("amount")).otherwise(0.0).alias("sale"),
        when(normalized_channel().isin(*CHANNELS), normalized_channel())
        .otherwise("other")
        .alias("channel"),
    )
    daily_totals = transactions.groupBy("merchant_id", "sale_day").agg(
        count("*").alias("row_count"),
        count_if("failed").alias("error_rows"),
        count_if(col("sale") > 0).alias("sale_count"),
        F.sum("sale").alias("sale_amount"),
        *[
            expr(f"sum(if(channel = '{name}', sale, 0))").alias(f"{name}_amount")
            for name in (*CHANNELS, "other")
        ],
    )
    month_window = Window.partitionBy(
        "merchant_id", truncate_to_month("sale_day")
    ).orderBy("sale_day")
    return daily_totals.withColumn(
        "month_to_date", F.sum("sale_amount").over(month_window)
    )


def compute_monthly_category_spend(
    stored_df: DataFrame, mcc_codes: DataFrame
) -> DataFrame:
    """Aggregate sales per category and month. Sales without a listed code are grouped under a null ``mcc``."""
    sales = with_category(
        select_distinct_sales(
            stored_df, "mcc", truncate_to_month("date").alias("month"), "client_id"
        ),
        mcc_codes,
    )
    monthly_totals = sales.groupBy(
        when(col("listed"), col("mcc")).alias("mcc"), "month", "description"
    ).agg(
        count("*").alias("sale_count"),
        F.sum("amount").alias("sale_amount"),
        count_distinct("client_id").alias("clients"),
    )
    category_window = Window.partitionBy("mcc").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(category_window), 1) == col(
        "month"
    )
    return monthly_totals.withColumns(
        {
            "month_share": col("sale_amount")
            / F.sum("sale_amount").over(Window.partitionBy("month")),
            "previous_amount": when(
                is_consecutive_month, lag("sale_amount").over(category_window)
            ),
        }
    )


def get_top_merchants(
    stored_df: DataFrame, directory: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` merchants by sales amount in each state, treating ``ONLINE`` as a separate state."""
    state = coalesce(
        normalized_state(), when(col("merchant_city") == "ONLINE", "ONLINE")
    )
    sales = select_distinct_sales(
        stored_df, state.alias("state"), "merchant_id"
    ).dropna()
    totals = sales.groupBy("state", "merchant_id").agg(
        count("*").alias("sale_count"), F.round(F.sum("amount"), 2).alias("sale_amount")
    )
    top_merchants = top_per_key(
        totals, ["state"], [desc("sale_amount"), "merchant_id"], n, "state_rank"
    )
    return with_merchant(top_merchants, directory).select(
        "state",
        "state_rank",
        "merchant_id",
        "merchant_name",
        "sale_count",
        "sale_amount",
    )


def count_errors_by_merchant(stored_df: DataFrame) -> DataFrame:
    """Count the occurrences per merchant of each error in the comma-separated ``errors`` column."""
    error_names = expr(
        "array_remove(array_distinct(transform(split(lower(errors), ','), name -> trim(name))), '')"
    )
    failed_df = select_distinct_rows(
        stored_df.filter(isnotnull("errors")),
        "merchant_id",
        "card_id",
        error_names.alias("names"),
    )
    exploded_df = failed_df.withColumn("sole", size("names") == 1).withColumn(
        "error_name", explode("names")
    )
    error_counts = exploded_df.groupBy("merchant_id", "error_name").agg(
        count("*").alias("error_rows"),
        count_if("sole").alias("sole_rows"),
        count_distinct("card_id").alias("cards"),
    )
    joined_df = lookup_join(
        error_counts,
        select_distinct_rows(stored_df, "merchant_id").groupBy("merchant_id").count(),
        "merchant_id",
    )
    return joined_df.withColumn("error_rate", col("error_rows") / col("count")).drop(
        "count"
    )


def build_client_profiles(stored_df: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics and the most frequent category for each client."""
    sales = materialize(
        select_distinct_sales(
            stored_df, "client_id", "date", "card_id", "merchant_id", "mcc"
        )
    )
    totals = sales.groupBy("client_id").agg(
        count("*").alias("sale_count"),
        F.sum("amount").alias("sale_amount"),
        F.min("date").alias("first_sale"),
        F.max("date").alias("last_sale"),
        count_distinct("card_id").alias("cards"),
    )
    # Aggregate separately: a second distinct count in the same aggregation would triple the shuffled rows.
    merchant_counts = sales.groupBy("client_id").agg(
        count_distinct("merchant_id").alias("merchants")
    )
    latest_day = stored_df.agg(truncate_to_day(F.max("date"))).scalar()
    return (
        totals.join(merchant_counts, "client_id")
        .join(compute_medians(sales, ["client_id"], "amount"), "client_id")
        .join(mode_per_key(sales, ["client_id"], "mcc"), "client_id", "left")
        .select(
            "client_id",
            "sale_count",
            "sale_amount",
            col("median").alias("median_amount"),
            "first_sale",
            "last_sale",
            date_diff(latest_day, truncate_to_day("last_sale")).alias("idle_days"),
            "cards",
            "merchants",
            col("mcc").alias("top_mcc"),
        )
    )
