"""Approximate queries using small, mergeable sketches, where an exact result would shuffle every value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    call_function,
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from tillgate.functions.cleaning import clean_amount, clean_zip
from tillgate.functions.conversion import as_bigint
from tillgate.functions.rules import DATE_PATTERN, ZIP_PATTERN
from tillgate.functions.times import truncate_to_month
from tillgate.functions.values import is_finite
from tillgate.operators.validation import filter_accepted

# HyperLogLog with 2**13 registers: a standard error of about 1.2% in at most 4 kB.
_REGISTER_BITS = 13
_SKETCH_COLUMNS = {"cards": "card_id", "clients": "client_id"}

# The Bloom filter allocates 16 bits per id, and each id sets 6 bits in one word, for a false positive rate of about 0.4%.
# Each shard is one Spark bitmap of 512 words.
_IDS_PER_SHARD = 2048
_NUM_BLOOM_HASHES = 6


def build_monthly_card_sketches(stored_df: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of distinct cards and clients per merchant and month."""
    # Hash the ids first because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(xxhash64(id_column), _REGISTER_BITS).alias(name)
        for name, id_column in _SKETCH_COLUMNS.items()
    ]
    grouped = stored_df.filter(isnotnull("merchant_id")).groupBy(
        "merchant_id", truncate_to_month("date").alias("month")
    )
    return grouped.agg(count("*").alias("row_count"), *sketches)


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Merge sketches from any number of loads to estimate each merchant's distinct cards and clients, monthly and overall."""
    grouped = sketches.groupingSets(
        [["merchant_id", "month"], ["merchant_id"]], "merchant_id", "month"
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    ]
    return grouped.agg(F.sum("row_count").alias("row_count"), *estimates)


def estimate_amount_quantiles(
    validated_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of accepted amounts per category and overall, in one pass."""
    estimates = percentile_approx("amount", [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    grouped = filter_accepted(validated_df).filter(is_finite("amount")).rollup("mcc")
    stats = grouped.agg(
        when(grouping("mcc") == 1, "all").otherwise("category").alias("scope"),
        count("*").alias("row_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        estimates.alias("p"),
    )
    return stats.selectExpr(
        "scope",
        "mcc",
        "row_count",
        "min_amount",
        "max_amount",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
    )


def find_frequent_invalid_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the amounts, dates and zips that make up at least ``min_support`` of their column's invalid values.

    Each task keeps a fixed-size frequent-items sketch, which avoids shuffling the long tail of rare values. The
    frequency error is less than ``min_support / 4``, and no value with a frequency below ``min_support / 2`` is returned.
    """
    invalid_conditions = {
        "amount": clean_amount("amount").isNull(),
        "date": ~col("date").rlike(DATE_PATTERN),
        "zip": ~clean_zip("zip").rlike(ZIP_PATTERN),
    }
    invalid_df = df.select(
        *[
            when(is_invalid, col(name)).alias(name)
            for name, is_invalid in invalid_conditions.items()
        ]
    )
    values = invalid_df.unpivot(
        [], list(invalid_conditions), "column_name", "value"
    ).dropna()
    top_k = call_function(
        "approx_top_k",
        col("value"),
        lit(math.ceil(2 / min_support)),
        lit(math.ceil(20 / min_support)),
    )
    top_values = values.groupBy("column_name").agg(
        top_k.alias("top"), count("*").alias("invalid_rows")
    )
    value_counts = top_values.select(
        "column_name", inline("top").alias("value", "estimated_rows"), "invalid_rows"
    )
    return value_counts.filter(
        col("estimated_rows") >= col("invalid_rows") * min_support * 0.75
    )


def _id_shard(num_shards: int) -> Column:
    return pmod(xxhash64("id"), lit(num_shards)).alias("shard")


_BLOOM_WORD_INDEX = "int(shiftrightunsigned(xxhash64(id, 1), 55))"
_BLOOM_BIT_OFFSETS = [
    f"int(shiftright(xxhash64(id, 1), {6 * n}) & 63)" for n in range(_NUM_BLOOM_HASHES)
]


def build_id_bloom_filter(stored_df: DataFrame) -> DataFrame:
    """Build a Bloom filter of the stored ids at two bytes per id, sharded so that it need not fit on one machine."""
    num_shards = stored_df.count() // _IDS_PER_SHARD + 1
    # Repartition first so that each task does not shuffle a nearly empty partial bitmap for every shard.
    ids = (
        stored_df.select("id")
        .dropna()
        .distinct()
        .select("id", _id_shard(num_shards))
        .repartition("shard")
    )
    bit_positions = explode(
        array(
            *[expr(f"{_BLOOM_WORD_INDEX} * 64L + {bit}") for bit in _BLOOM_BIT_OFFSETS]
        )
    ).alias("place")
    bitmaps = (
        ids.select("shard", bit_positions)
        .groupBy("shard")
        .agg(bitmap_construct_agg("place").alias("bits"))
    )
    return bitmaps.withColumn("shards", lit(num_shards).cast("bigint"))


def probe_id_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Look up each submitted integer id in a filter from ``build_id_bloom_filter``.

    ``maybe_stored`` has no false negatives. The ids are shuffled once: by shard to probe and count, or only to count
    if the filter is small enough to broadcast.
    """
    first_shard = bloom_filter.select("shards").first()
    ids = (
        df.select(as_bigint("id").alias("id"))
        .dropna()
        .select("id", _id_shard(first_shard.shards if first_shard else 1))
    )
    word = expr(
        f"bigint(conv(hex(substr(bits, {_BLOOM_WORD_INDEX} * 8 + 1, 8)), 16, -10))"
    )
    # The bitmap is little-endian but the word is parsed as big-endian, so XOR with 56 reverses the byte order.
    all_bits_set = " AND ".join(
        f"getbit(word, {bit} ^ 56) <=> 1" for bit in _BLOOM_BIT_OFFSETS
    )
    grouped = (
        ids.join(bloom_filter, "shard", "left")
        .withColumn("word", word)
        .groupBy("shard", "id")
    )
    return grouped.agg(
        count("*").alias("occurrences"), F.max(expr(all_bits_set)).alias("maybe_stored")
    ).drop("shard")
