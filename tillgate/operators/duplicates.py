"""Detect duplicate transactions and files. Rows are compared by fingerprint to avoid shuffling full records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from tillgate.functions.values import fingerprint, is_not_blank
from tillgate.operators.groups import find_connected_groups
from tillgate.plans.joins import lookup_join, semi_join
from tillgate.plans.ordered import with_running_totals
from tillgate.plans.tasks import repartition_across_cores
from tillgate.plans.workspace import materialize
from tillgate.schemas import FIELDS

# Number of tasks that share the pair generation for one skewed join key.
_NUM_SALT_BUCKETS = 32


def _content_digest() -> Column:
    """Aggregate a multiset of fingerprints into a digest that is independent of row order and partitioning."""
    hash_sums = [
        F.sum(col("row")[field].cast("decimal(28,0)")).alias(field)
        for field in ("high", "low")
    ]
    return struct(count("*").alias("size"), *hash_sums)


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Find ids that appear on multiple rows. One variant means exact duplicates; more mean conflicting versions."""
    duplicate_ids = materialize(
        transactions.filter(isnotnull("id")).groupBy("id").count().filter("count > 1")
    )
    versions = transactions.select(
        "id", "arrived_at", "file_id", "line_no", fingerprint(FIELDS).alias("row")
    )
    return (
        semi_join(versions, duplicate_ids, "id")
        .groupBy("id")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("file_id").alias("files"),
            count_distinct("row").alias("variants"),
            F.min(struct("arrived_at", "file_id", "line_no")).alias("first"),
        )
        .withColumns(
            {
                "first_file_id": col("first.file_id"),
                "first_line_no": col("first.line_no"),
            }
        )
        .drop("first")
    )


def find_duplicate_files(transactions: DataFrame) -> DataFrame:
    """Find files with identical multisets of rows and map each to the earliest file in its group."""
    by_file = transactions.withColumn("row", fingerprint(FIELDS)).groupBy("file_id")
    files = materialize(
        by_file.agg(
            _content_digest().alias("content"), F.min("arrived_at").alias("arrived_at")
        )
    )
    groups = files.groupBy("content").agg(
        F.min(struct("arrived_at", "file_id"))["file_id"].alias("original_file_id"),
        count("*").alias("group_files"),
    )
    return lookup_join(
        files, groups.filter("group_files > 1"), "content", "inner"
    ).select(
        "file_id",
        "original_file_id",
        col("content.size").alias("row_count"),
        "group_files",
    )


def group_overlapping_files(transactions: DataFrame) -> DataFrame:
    """Group files that share transaction ids, directly or transitively."""
    edges = transactions.select(
        "file_id", when(is_not_blank("id"), col("id")).alias("id")
    )
    return find_connected_groups(edges, "file_id", "id").selectExpr(
        "file_id",
        "group_id",
        "group_members AS group_files",
        "shared_items AS shared_ids",
    )


def find_similar_files(transactions: DataFrame, threshold: float = 0.85) -> DataFrame:
    """Find all file pairs whose row sets have an exact Jaccard similarity of at least ``threshold``.

    Files with identical row sets are reduced to one representative, and files that share too few rows with other
    files are pruned. Prefix filtering (Bayardo et al., 2007) generates candidate pairs from the rest.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    file_rows = materialize(
        transactions.select("file_id", fingerprint(FIELDS).alias("row")).distinct()
    )
    digests = file_rows.groupBy("file_id").agg(_content_digest().alias("content"))
    representatives = digests.groupBy("content").agg(F.min("file_id").alias("leader"))
    files = materialize(
        lookup_join(digests, representatives, "content").select(
            "file_id", "leader", "content.size"
        )
    )

    tokens = materialize(
        _group_shared_rows(file_rows, files.filter("file_id = leader").drop("leader"))
    )
    similar_pairs = _find_similar_pairs(tokens, threshold)
    identical_pairs = (
        files.filter("file_id <> leader")
        .selectExpr("leader AS a", "leader AS b", "1D AS similarity")
        .distinct()
    )
    return _expand_to_file_pairs(similar_pairs.unionByName(identical_pairs), files)


def _group_shared_rows(file_rows: DataFrame, file_sizes: DataFrame) -> DataFrame:
    """Collapse each file's shared rows into one weighted token (``bundle``) per set of files that contain them.

    Two near-duplicate files therefore reduce to a single token regardless of size. Tokens sort from rare to common.
    """
    file_rows = semi_join(file_rows, file_sizes, "file_id")
    file_hash = fingerprint(["file_id"])
    token = struct(
        floor(log2(count("*"))).alias("spread"),
        bit_xor(file_hash["high"]).alias("high"),
        bit_xor(file_hash["low"]).alias("low"),
    )
    row_tokens = (
        file_rows.groupBy("row").agg(token.alias("bundle")).filter("bundle.spread > 0")
    )
    token_counts = (
        lookup_join(file_rows, row_tokens, "row", "inner")
        .groupBy("file_id", "bundle")
        .agg(count("*").alias("n"))
    )
    return lookup_join(token_counts, file_sizes, "file_id")


def _find_similar_pairs(tokens: DataFrame, threshold: float) -> DataFrame:
    """Find file pairs ``a < b`` with a similarity of at least ``threshold``.

    In a matching pair, at least ``threshold`` of each file's rows sort at or after the first shared token. Only
    tokens in that prefix generate candidates, which excludes boilerplate rows common to many files.
    """
    block = struct("bundle.spread", shiftright("bundle.high", 58))
    running_totals = with_running_totals(tokens, ["file_id"], "bundle", block, ["n"])
    prefixes = materialize(
        running_totals.filter(expr("(n_total - n_so_far + n) / size") >= threshold)
    )
    left = prefixes.selectExpr("bundle", "file_id AS a", "size AS size_a")
    right = prefixes.selectExpr("bundle", "file_id AS b", "size AS size_b")
    size_filter = least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold
    candidates = (
        _salted_join(left, right, "bundle", "a")
        .filter(expr("a < b") & size_filter)
        .drop("bundle")
        .distinct()
    )

    left_tokens = tokens.selectExpr("file_id AS a", "bundle", "n").join(candidates, "a")
    shared_tokens = semi_join(
        left_tokens, tokens.withColumnRenamed("file_id", "b"), "b", "bundle"
    )
    similarity = expr("sum(n) / (max(size_a) + max(size_b) - sum(n))").alias(
        "similarity"
    )
    return (
        shared_tokens.groupBy("a", "b")
        .agg(similarity)
        .filter(col("similarity") >= threshold)
    )


def _expand_to_file_pairs(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of the files they represent."""
    left_expanded = files.selectExpr("leader AS a", "file_id AS x").join(pairs, "a")
    file_pairs = _salted_join(
        left_expanded, files.selectExpr("leader AS b", "file_id AS y"), "b", "x"
    ).filter("a <> b OR x < y")
    return file_pairs.selectExpr(
        "least(x, y) AS file_a", "greatest(x, y) AS file_b", "similarity"
    )


def _salted_join(
    left: DataFrame, right: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Run a salted many-to-many join. Small inputs can produce a large output, which AQE cannot detect."""
    salted = left.withColumn("salt", pmod(F.hash(salt_by), lit(_NUM_SALT_BUCKETS)))
    replicated = right.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return (
        repartition_across_cores(salted, join_key, "salt")
        .join(replicated.hint("merge"), [join_key, "salt"])
        .drop("salt")
    )
