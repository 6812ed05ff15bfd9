"""Duplicate transactions and files, and changes between resubmissions."""

from pyspark.sql import DataFrame, SparkSession

from tillgate.operators import duplicates
from tillgate.operators.merging import track_reject_outcomes, diff_file_versions
from tillgate.queries import sql_parts as sql
from tillgate.sources.tables import read_table, read_tables


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids submitted more than once, distinguishing exact duplicates from conflicting versions."""
    return duplicates.find_duplicate_ids(
        read_table(spark, data_dir, "raw_transactions")
    )


DUPLICATE_TRANSACTION_IDS_SQL = f"""
SELECT id, count(*) AS occurrences, count(DISTINCT file_id) AS files, count(DISTINCT [{sql.FIELDS}]) AS variants,
    first(file_id ORDER BY arrived_at, file_id, line_no) AS first_file_id,
    first(line_no ORDER BY arrived_at, file_id, line_no) AS first_line_no
FROM raw_transactions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def duplicate_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that have identical content under different names."""
    return duplicates.find_duplicate_files(
        read_table(spark, data_dir, "raw_transactions")
    )


DUPLICATE_FILE_CONTENTS_SQL = f"""
SELECT file_id, first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_file_id,
    len(content) AS row_count, count(*) OVER (PARTITION BY content) AS group_files
FROM (
    SELECT file_id, min(arrived_at) AS arrived_at, list_sort(list([{sql.FIELDS}])) AS content
    FROM raw_transactions GROUP BY file_id
)
QUALIFY group_files > 1
"""


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file pairs whose rows have a Jaccard similarity of at least 85%, such as a lightly edited, renamed copy."""
    return duplicates.find_similar_files(
        read_table(spark, data_dir, "raw_transactions")
    )


NEAR_DUPLICATE_FILES_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, [{sql.FIELDS}] AS content FROM raw_transactions)
)
SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.content IS NOT DISTINCT FROM b.content AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size HAVING similarity >= 0.85
"""


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that share transactions, directly or transitively, so they can be reloaded together."""
    return duplicates.group_overlapping_files(
        read_table(spark, data_dir, "raw_transactions")
    )


OVERLAPPING_FILE_GROUPS_SQL = """
WITH RECURSIVE overlap AS (
    SELECT DISTINCT a.file_id, b.file_id AS other, id FROM raw_transactions a JOIN raw_transactions b USING (id)
    WHERE a.file_id <> b.file_id AND trim(id, ' ') <> ''
), reach (file_id, origin) AS (
    SELECT DISTINCT file_id, file_id FROM raw_transactions
    UNION SELECT other, origin FROM reach JOIN overlap USING (file_id) WHERE origin < other
)
SELECT file_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_files,
    (SELECT count(DISTINCT id) FROM overlap WHERE overlap.file_id = labelled.file_id) AS shared_ids
FROM (SELECT file_id, min(origin) AS group_id FROM reach GROUP BY file_id) labelled
"""


def resend_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that a merchant added, removed or changed when resending a file."""
    return diff_file_versions(
        *read_tables(spark, data_dir, "raw_transactions", "resent_transactions")
    )


_DIFFERING = ", ".join(
    f"CASE WHEN change = 'changed' AND o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in sql.FIELDS.split(", ")
)
RESEND_DIFFERENCES_SQL = f"""
WITH earlier AS (
    SELECT * FROM raw_transactions WHERE id IS NOT NULL AND file_id IN (SELECT file_id FROM resent_transactions)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, id)
), later AS (
    SELECT * FROM resent_transactions
    QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_id)
        AND line_no = max(line_no) OVER (PARTITION BY file_id, arrived_at, id) AND id IS NOT NULL
)
SELECT file_id, id,
    CASE WHEN o.line_no IS NULL THEN 'added' WHEN n.line_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
    list_filter([{_DIFFERING}], lambda name: name IS NOT NULL) AS changed_columns,
    o.line_no AS old_line_no, n.line_no AS new_line_no
FROM earlier o FULL JOIN later n USING (file_id, id) WHERE change <> 'changed' OR len(changed_columns) > 0
"""


def outstanding_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the merchant ever submitted a valid version of each rejected row, and how long it took."""
    return track_reject_outcomes(
        *read_tables(spark, data_dir, "raw_transactions", "resent_transactions")
    )


OUTSTANDING_REJECTS_SQL = f"""
WITH every AS {sql.tagged_sql("(FROM raw_transactions UNION ALL FROM resent_transactions)")}, matches AS (
    SELECT {sql.FILE_MERCHANT} AS sender, id, file_id AS match_file_id, arrived_at AS match_arrived_at
    FROM every WHERE reject_reason = '-' AND trim(id, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY sender, id ORDER BY arrived_at, file_id) = 1
)
SELECT file_id, line_no, id, sender AS merchant_id, reject_reason,
    CASE WHEN coalesce(trim(id, ' '), '') = '' THEN 'untraceable' WHEN match_file_id IS NULL THEN 'open'
         WHEN match_arrived_at > arrived_at THEN 'corrected' ELSE 'already accepted' END AS outcome,
    match_file_id, match_arrived_at,
    date_diff('day', arrived_at, CASE outcome WHEN 'corrected' THEN match_arrived_at
        WHEN 'open' THEN (SELECT max(arrived_at) FROM every) END)::INTEGER AS waited_days
FROM (SELECT *, {sql.FILE_MERCHANT} AS sender FROM {sql.TAGGED} WHERE reject_reason <> '-')
LEFT JOIN matches USING (sender, id)
"""
