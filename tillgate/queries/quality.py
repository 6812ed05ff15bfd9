"""Data quality metrics by merchant and over time, and profiling of submitted values."""

from pyspark.sql import DataFrame, SparkSession

from tillgate.operators import profiling, quality
from tillgate.operators.summary import compute_quality_counts
from tillgate.queries import sql_parts as sql
from tillgate.queries.inputs import compute_file_counts, read_tagged_rows
from tillgate.sources.tables import read_table, read_tables


def merchant_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by reject rate across all their submissions."""
    return quality.build_merchant_scorecard(
        compute_file_counts(spark, data_dir),
        read_table(spark, data_dir, "merchant_info"),
    )


MERCHANT_QUALITY_SCORECARD_SQL = f"""
WITH totals AS (
    SELECT merchant_id, count(*) AS files, CAST(sum(total_rows) AS BIGINT) AS total_rows,
        CAST(sum(rejected_rows) AS BIGINT) AS rejected_rows,
        sum(rejected_rows) / nullif(sum(total_rows), 0) AS reject_rate
    FROM {sql.ALL_FILES} GROUP BY merchant_id
), reasons AS (
    SELECT merchant AS merchant_id, reject_reason AS top_reason
    FROM (SELECT {sql.FILE_MERCHANT} AS merchant, reject_reason FROM {sql.TAGGED} WHERE reject_reason <> '-')
    GROUP BY merchant, reject_reason
    QUALIFY row_number() OVER (
        PARTITION BY merchant
        ORDER BY count(*) DESC, list_position(['Amount', 'client_id', 'Date', 'card_id'], reject_reason[25:])) = 1
)
SELECT merchant_id, merchant_name, files, total_rows, rejected_rows, reject_rate, top_reason,
    CASE WHEN reject_rate IS NOT NULL THEN rank() OVER (ORDER BY reject_rate DESC NULLS LAST) END AS worst_rank
FROM totals LEFT JOIN reasons USING (merchant_id) LEFT JOIN {sql.MERCHANTS} USING (merchant_id)
"""


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reject rates by business type and merchant state, with all subtotals."""
    counts = compute_quality_counts(read_tagged_rows(spark, data_dir))
    return quality.build_reject_rate_cube(
        counts, read_table(spark, data_dir, "merchant_info")
    )


QUALITY_ROLLUP_SQL = f"""
SELECT ['type_state', 'type', 'state', 'total'][grouping(business_type, merchant_state) + 1] AS level,
    business_type, merchant_state, count(*) AS files, CAST(sum(total_rows) AS BIGINT) AS total_rows,
    CAST(sum(rejected_rows) AS BIGINT) AS rejected_rows, sum(rejected_rows) / sum(total_rows) AS reject_rate
FROM {sql.SUBMITTED_FILES} LEFT JOIN {sql.MERCHANTS} USING (merchant_id)
GROUP BY CUBE (business_type, merchant_state) HAVING count(*) > 0
"""


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily submission volume and reject rate, with a seven-day trailing rate."""
    return quality.compute_daily_trend(read_tagged_rows(spark, data_dir))


DAILY_QUALITY_TREND_SQL = f"""
WITH submitted AS (SELECT CAST(arrived_at AS DATE) AS arrival_day, * FROM {sql.TAGGED}),
calendar AS (
    SELECT CAST(unnest(generate_series(min(arrival_day), max(arrival_day), INTERVAL 1 DAY)) AS DATE) AS arrival_day
    FROM submitted
), days AS (
    SELECT arrival_day, count(DISTINCT file_id) AS files, count(file_id) AS total_rows,
        count(*) FILTER (reject_reason <> '-') AS rejected_rows
    FROM calendar LEFT JOIN submitted USING (arrival_day) GROUP BY arrival_day
)
SELECT *, rejected_rows / nullif(total_rows, 0) AS reject_rate,
    sum(rejected_rows) OVER recent / nullif(sum(total_rows) OVER recent, 0) AS week_reject_rate
FROM days WINDOW recent AS (ORDER BY arrival_day ROWS 6 PRECEDING)
"""


def reject_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's reject rate with the merchant's previous five files; a spike suggests a broken export."""
    return quality.detect_reject_spikes(read_tagged_rows(spark, data_dir))


REJECT_RATE_SPIKES_SQL = f"""
SELECT file_id, merchant_id, total_rows, rejected_rows,
    sum(rejected_rows) OVER recent / sum(total_rows) OVER recent AS baseline_rate,
    coalesce(rejected_rows >= 5 AND rejected_rows / total_rows > 2 * baseline_rate, false) AS spike
FROM {sql.SUBMITTED_FILES}
JOIN (SELECT file_id, min(arrived_at) AS arrived_at FROM raw_transactions GROUP BY file_id) USING (file_id)
WINDOW recent AS (PARTITION BY merchant_id ORDER BY arrived_at, file_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def submission_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each merchant's lag in days between transaction date and arrival."""
    return quality.compute_submission_lag(read_tagged_rows(spark, data_dir))


SUBMISSION_LAG_SQL = f"""
SELECT merchant AS merchant_id, count(*) FILTER (late < 0) AS future_rows,
    count(*) FILTER (late BETWEEN 0 AND 7) AS week_rows, count(*) FILTER (late BETWEEN 8 AND 30) AS month_rows,
    count(*) FILTER (late > 30) AS later_rows,
    list(late ORDER BY late)[(count(*) + 1) // 2] AS median_lag, max(late) AS max_lag
FROM (
    SELECT {sql.FILE_MERCHANT} AS merchant, CAST(CAST(arrived_at AS DATE) - CAST(typed_date AS DATE) AS INTEGER) AS late
    FROM {sql.ACCEPTED} WHERE typed_date IS NOT NULL
)
GROUP BY merchant
"""


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of five rows per merchant and outcome for manual review."""
    return quality.stratified_sample(read_tagged_rows(spark, data_dir), seed=seed)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each submitted column: null and blank counts, cardinality, lengths and most frequent value."""
    return profiling.profile_columns(read_table(spark, data_dir, "raw_transactions"))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS null_rows,
        CAST(coalesce(sum(n) FILTER (trim(v, ' ') = ''), 0) AS BIGINT) AS blank_rows, count(v) AS distinct_values,
        CAST(min(length(v)) AS INTEGER) AS min_length, CAST(max(length(v)) AS INTEGER) AS max_length,
        first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
        coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_rows
    FROM (SELECT {name} AS v, count(*) AS n FROM raw_transactions GROUP BY v)
    """ for name in sql.FIELDS.split(", "))


def value_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the format patterns found in submitted ids, dates, amounts and zip codes."""
    return profiling.profile_value_formats(
        read_table(spark, data_dir, "raw_transactions")
    )


VALUE_SHAPE_CENSUS_SQL = """
SELECT column_name, regexp_replace(regexp_replace(v, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count, count(DISTINCT file_id) AS files, min(v) AS example
FROM (
    SELECT file_id, unnest(['id', 'date', 'amount', 'zip']) AS column_name, unnest([id, date, amount, zip]) AS v
    FROM raw_transactions
)
GROUP BY 1, 2
"""


def fill_missing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing merchant states using the historical mode for the zip code, falling back to the city."""
    return profiling.impute_missing_states(
        *read_tables(spark, data_dir, "raw_transactions", "stored_transactions")
    )


def _state_mode_sql(location_col: str, basis: str) -> str:
    return f"""(
    SELECT {location_col} AS place,
        {{'filled_state': merchant_state, 'basis': '{basis}', 'support': count(*) / sum(count(*)) OVER voters}} AS vote
    FROM stored_transactions WHERE trim(merchant_state, ' ') <> '' GROUP BY {location_col}, merchant_state
    WINDOW voters AS (PARTITION BY {location_col})
    QUALIFY row_number() OVER (voters ORDER BY count(*) DESC, merchant_state) = 1
)"""


FILL_MISSING_STATE_SQL = f"""
SELECT file_id, line_no, unnest(coalesce(z.vote, c.vote))
FROM {sql.TAGGED}
LEFT JOIN {_state_mode_sql("zip", "zip")} z ON z.place = CASE WHEN NOT fails_zip THEN zip END
LEFT JOIN {_state_mode_sql("merchant_city", "city")} c ON c.place = merchant_city
WHERE merchant_state IS NULL AND merchant_city IS DISTINCT FROM 'ONLINE'
"""


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between newly submitted and historical amounts for each category."""
    return profiling.compute_amount_drift(
        read_tagged_rows(spark, data_dir),
        read_table(spark, data_dir, "stored_transactions"),
    )


AMOUNT_DRIFT_SQL = f"""
WITH amounts AS (
    SELECT mcc, amount, amount AS fresh FROM {sql.ACCEPTED}
    UNION ALL BY NAME SELECT mcc, amount, amount AS past FROM stored_transactions
), gaps AS (
    SELECT *, abs(count(fresh) OVER upto / nullif(count(fresh) OVER category, 0)
                  - count(past) OVER upto / nullif(count(past) OVER category, 0)) AS gap
    FROM amounts WHERE mcc IS NOT NULL AND isfinite(amount)
    WINDOW category AS (PARTITION BY mcc), upto AS (PARTITION BY mcc ORDER BY amount)
)
SELECT mcc, count(fresh) AS new_rows, count(past) AS old_rows,
    median(fresh) AS new_median, median(past) AS old_median, max(gap) AS distance
FROM gaps GROUP BY mcc
"""
