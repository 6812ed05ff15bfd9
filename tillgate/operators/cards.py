"""Detect card usage patterns: high velocity, duplicate charges, impossible travel, retries and subscriptions.

No window spans a card's full transaction history. Each is partitioned by time slice or runs over distinct days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    struct,
    when,
    xxhash64,
)

from tillgate.functions.times import (
    HOUR,
    MICROSECOND,
    truncate_to_day,
    interval_seconds,
    seconds_between,
    time_bucket,
)
from tillgate.functions.values import is_not_blank, positive_or_zero
from tillgate.operators.groups import find_connected_groups
from tillgate.operators.spend import (
    normalized_channel,
    select_distinct_rows,
    is_sale,
    normalized_state,
)
from tillgate.plans.joins import semi_join
from tillgate.plans.ordered import with_time_slices, integer_block, with_previous
from tillgate.plans.workspace import materialize

_CHARGE_KEYS = ("card_id", "merchant_id", "amount")


def filter_rows_with_card(stored: DataFrame) -> DataFrame:
    """Keep rows with a non-blank ``card_id``. A blank id passes validation but does not identify a card."""
    return stored.filter(is_not_blank("card_id"))


def _filter_charges(stored: DataFrame) -> DataFrame:
    return filter_rows_with_card(stored).filter(is_sale() & isnotnull("merchant_id"))


def velocity_alerts(
    stored: DataFrame, span: int = HOUR, min_uses: int = 5
) -> DataFrame:
    """Find timestamps at which a card had at least ``min_uses`` transactions in the trailing ``span`` seconds.

    Time is split into buckets of ``span`` seconds. A transaction enters the sliding window at its timestamp and exits
    one bucket later, so the window holds the current bucket's entries so far plus its pending exits. This takes two
    running sums per bucket. The cost is linear in the row count even for hot cards, and avoiding subtraction keeps
    one very large amount from degrading the precision of later sums.
    """
    is_entry = col("enters")
    usage_events = (
        materialize(
            select_distinct_rows(
                _filter_velocity_candidates(stored, span, min_uses),
                "card_id",
                "merchant_id",
                "date",
                "amount",
            )
        )
        .withColumns({"uses": lit(1), "span_amount": positive_or_zero("amount")})
        .withColumn("enters", explode(lit([True, False])))
        .withColumn(
            "date",
            when(is_entry, col("date")).otherwise(col("date") + interval_seconds(span)),
        )
    )
    events = usage_events.unionByName(
        _distinct_merchant_deltas(usage_events, span), allowMissingColumns=True
    ).fillna(0)

    measures = ("uses", "merchants", "span_amount")
    timestamp_totals = events.groupBy("card_id", "date").agg(
        *[
            F.sum(when(is_entry, col(name)).otherwise(0)).alias(f"{name}_in")
            for name in measures
        ],
        *[
            F.sum(when(~is_entry, col(name)).otherwise(0)).alias(f"{name}_out")
            for name in measures
        ],
    )
    bucket_window = Window.partitionBy("card_id", "slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = bucket_window.orderBy("date")
    desc_window = bucket_window.orderBy(desc("date"))
    rolling_totals = timestamp_totals.withColumn(
        "slot", time_bucket("date", span)
    ).withColumns(
        {
            name: F.sum(f"{name}_in").over(asc_window)
            + F.sum(f"{name}_out").over(desc_window)
            for name in measures
        }
    )
    return rolling_totals.filter(
        (col("uses_in") > 0) & (col("uses") >= min_uses)
    ).select("card_id", "date", *measures)


def _filter_velocity_candidates(
    stored: DataFrame, span: int, min_uses: int
) -> DataFrame:
    """Keep only rows that could contribute to a velocity alert.

    An alert's window overlaps two time buckets, so one of them must contain at least half of ``min_uses``.
    """
    bucketed = filter_rows_with_card(stored).withColumn(
        "slot", time_bucket("date", span)
    )
    hot_buckets = (
        bucketed.groupBy("card_id", "slot").count().filter(col("count") * 2 >= min_uses)
    )
    candidate_buckets = hot_buckets.select(
        "card_id", explode(expr("sequence(slot - 1, slot + 1)")).alias("slot")
    )
    return semi_join(bucketed, materialize(candidate_buckets), "card_id", "slot")


def _distinct_merchant_deltas(usage_events: DataFrame, span: int) -> DataFrame:
    """Build entry and exit events that let the running sums count distinct merchants.

    A merchant enters the window with its first transaction in the bucket. It exits when its last transaction from
    the previous bucket expires, or just before it re-enters, whichever is earlier.
    """
    bucket = time_bucket("date", span)
    by_merchant = usage_events.filter(isnotnull("merchant_id")).groupBy(
        "card_id", bucket.alias("slot"), "merchant_id"
    )
    boundaries = by_merchant.agg(
        expr("min(date) FILTER (WHERE enters)").alias("entry"),
        expr("max(date) FILTER (WHERE NOT enters)").alias("exit"),
    )
    exit_at = when(
        col("exit") >= col("entry"), col("entry") - interval_seconds(MICROSECOND)
    ).otherwise(col("exit"))
    events = boundaries.withColumn("exit", exit_at).selectExpr(
        "*", "stack(2, true, entry, false, exit) AS (enters, date)"
    )
    return events.filter(bucket == col("slot")).select(
        "card_id", "date", "enters", lit(1).alias("merchants")
    )


def repeated_charges(stored: DataFrame, within: int = 120) -> DataFrame:
    """Find charges that repeat a card, merchant and amount under a different id at most ``within`` seconds later."""
    hashed = (
        _filter_charges(stored)
        .filter(isnotnull("id"))
        .withColumn("kind", xxhash64(*_CHARGE_KEYS))
    )
    # Most charges are unique and can be ruled out by shuffling only their key hashes.
    duplicate_hashes = materialize(hashed.groupBy("kind").count().filter("count > 1"))
    charges = (
        semi_join(hashed, duplicate_hashes, "kind")
        .groupBy(*_CHARGE_KEYS, "id")
        .agg(F.min("date").alias("date"))
    )
    sliced = with_time_slices(charges, "date", within)
    # A terminal replaying one sale under new ids gives them all the same timestamp, so split by id to avoid skew.
    block = struct("date", integer_block("id"))
    return (
        with_previous(sliced, [*_CHARGE_KEYS, "slice"], ["date", "id"], block)
        .filter(
            ~col("borrowed")
            & (col("date") - col("previous.date") <= interval_seconds(within))
        )
        .select(
            *_CHARGE_KEYS,
            "id",
            "date",
            col("previous.id").alias("previous_id"),
            seconds_between("previous.date", "date").alias("gap_seconds"),
        )
    )


def state_hops(stored: DataFrame, within: int = HOUR) -> DataFrame:
    """Find card-present transactions that directly follow one in another state by at most ``within`` seconds."""
    card_present = filter_rows_with_card(stored).filter(
        normalized_channel().isin("chip", "swipe")
    )
    visits = (
        card_present.select("card_id", "date", normalized_state().alias("state"))
        .dropna()
        .distinct()
    )
    window = Window.partitionBy("card_id", "slice").orderBy("date", "state")
    is_impossible_travel = (col("state") != col("previous_state")) & (
        col("date") - col("previous_date") <= interval_seconds(within)
    )
    return (
        with_time_slices(visits, "date", within)
        .withColumns(
            {
                "previous_state": lag("state").over(window),
                "previous_date": lag("date").over(window),
            }
        )
        .filter(is_impossible_travel & ~col("borrowed"))
        .drop("slice", "borrowed")
    )


def retry_outcomes(stored: DataFrame, within: int = HOUR) -> DataFrame:
    """Match each declined payment to the card's next sale at that merchant, if any, up to ``within`` seconds later.

    This is an as-of join that avoids generating pairs by scanning declines and sales together in reverse time order.
    """
    keys = ["card_id", "merchant_id"]
    transactions = filter_rows_with_card(stored).filter(isnotnull("merchant_id"))
    attempts = transactions.groupBy(*keys, "date").agg(
        (count("errors") > 0).alias("declined"),
        F.min(when(is_sale(), col("amount"))).alias("amount"),
    )
    lookahead_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_sale = last(
        when(isnotnull("amount"), struct("date", "amount")), ignorenulls=True
    ).over(lookahead_window)
    retry = when(
        col("sale.date") - col("date") <= interval_seconds(within), col("sale")
    )
    return (
        with_time_slices(attempts, "date", -within)
        .withColumn("sale", next_sale)
        .filter("declined AND NOT borrowed")
        .select(
            *keys,
            "date",
            retry.isNotNull().alias("recovered"),
            retry["date"].alias("retry_date"),
            retry["amount"].alias("retry_amount"),
        )
    )


def find_subscriptions(
    stored: DataFrame, interval_days: tuple[int, int] = (27, 33), min_charges: int = 3
) -> DataFrame:
    """Find runs of recurring charges with the same card, merchant and amount, about a month apart by default."""
    charge_days = (
        _filter_charges(stored)
        .select(*_CHARGE_KEYS, truncate_to_day("date").alias("day"))
        .distinct()
    )
    window = Window.partitionBy(*_CHARGE_KEYS).orderBy("day")
    continues_run = date_diff("day", lag("day").over(window)).between(*interval_days)
    runs = charge_days.withColumn(
        "start", when(continues_run, None).otherwise(col("day"))
    )
    return (
        runs.withColumn("first_day", F.max("start").over(window))
        .groupBy(*_CHARGE_KEYS, "first_day")
        .agg(F.max("day").alias("last_day"), count("*").alias("charges"))
        .filter(col("charges") >= min_charges)
    )


def group_clients_by_shared_cards(stored: DataFrame) -> DataFrame:
    """Group clients connected by shared cards, which may indicate households, fraud rings or misassigned ids."""
    return find_connected_groups(
        filter_rows_with_card(stored).filter(is_not_blank("client_id")),
        "client_id",
        "card_id",
    ).selectExpr(
        "client_id",
        "group_id",
        "group_members AS group_clients",
        "group_items AS group_cards",
    )
