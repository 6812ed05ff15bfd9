"""DuckDB SQL fragments shared by the ``*_SQL`` statements, intentionally independent of the Spark implementation."""

FILE_MERCHANT = "regexp_replace(file_id, '_[^_]*$', '')"
DATE_PATTERN = r"'\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'"
# A plain DuckDB cast would accept "+-1" and "1_000" as numbers.
AMOUNT = "CASE WHEN NOT regexp_matches(amount, '[+][$]*-|_') THEN TRY_CAST(replace(amount, '$', '') AS DOUBLE) END"
INTEGER_ID = (
    r"CASE WHEN regexp_full_match(id, ' *[+-]?\d+ *') THEN TRY_CAST(id AS BIGINT) END"
)
IS_SALE = "errors IS NULL AND isfinite(amount) AND amount > 0"
HAS_CARD = "trim(card_id, ' ') <> ''"
POSITIVE_AMOUNT = "CASE WHEN isfinite(amount) AND amount > 0 THEN amount ELSE 0 END"

FIELDS_AFTER_DATE = "client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors"
FIELDS = f"id, date, {FIELDS_AFTER_DATE}"
TYPED_FIELDS = f"typed_id AS id, typed_date AS date, {FIELDS_AFTER_DATE}"
ROW_COUNTS = "total_rows, accepted_rows, rejected_rows"
REASON_COUNTS = "bad_amount, bad_client_id, bad_date, bad_card_id"

SALES = f"(SELECT DISTINCT * FROM stored_transactions WHERE {IS_SALE})"

MERCHANTS = """(
    SELECT * FROM merchant_info
    WHERE merchant_id IS NOT NULL AND merchant_name IS NOT NULL
      AND business_type IS NOT NULL AND merchant_state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY merchant_name, business_type, merchant_state) = 1
)"""

RECIPIENTS = """(
    SELECT merchant_id, array_to_string(list_sort(list(DISTINCT trim(email, ' '))), ',') AS recipient
    FROM merchant_contacts WHERE contains(email, '@') GROUP BY merchant_id
)"""


def tagged_sql(source: str) -> str:
    """Build a subquery that cleans rows and adds the reject reason, validation flags, and typed id and date."""
    return rf"""(
    SELECT *,
        CASE WHEN fails_amount THEN 'Rejected due to Invalid Amount'
             WHEN client_id IS NULL THEN 'Rejected due to Invalid client_id'
             WHEN fails_date THEN 'Rejected due to Invalid Date'
             WHEN card_id IS NULL THEN 'Rejected due to Invalid card_id'
             ELSE '-' END AS reject_reason,
        CASE WHEN id IS NOT NULL AND typed_id IS NULL THEN 'id' WHEN typed_date IS NULL THEN 'date' END AS load_error
    FROM (
        SELECT *,
            amount IS NULL OR (amount < 0 AND errors IS DISTINCT FROM 'Insufficient Balance') AS fails_amount,
            date IS NULL OR NOT regexp_full_match(date, {DATE_PATTERN}) AS fails_date,
            zip IS NULL OR NOT regexp_full_match(zip, '\d\d\d\d\d') AS fails_zip,
            merchant_state IS NULL AND coalesce(merchant_city <> 'ONLINE', false) AS fails_state,
            {INTEGER_ID} AS typed_id,
            CASE WHEN date >= '0001' AND CAST(TRY_CAST(date AS TIMESTAMP) AS VARCHAR) = date
                 THEN TRY_CAST(date AS TIMESTAMP) END AS typed_date
        FROM (SELECT * REPLACE ({AMOUNT} AS amount, regexp_replace(zip, '(?s)\..*', '') AS zip) FROM {source})
    )
)"""


def file_counts_sql(tagged_rows: str, files: str) -> str:
    """Build a subquery of quality counts for each file that appears in ``files`` or ``tagged_rows``."""
    return f"""(
    SELECT file_id, {FILE_MERCHANT} AS merchant_id,
        count(reject_reason) AS total_rows,
        count(*) FILTER (reject_reason = '-') AS accepted_rows,
        count(*) FILTER (reject_reason <> '-') AS rejected_rows,
        count(*) FILTER (reject_reason LIKE '% Amount') AS bad_amount,
        count(*) FILTER (reject_reason LIKE '% client_id') AS bad_client_id,
        count(*) FILTER (reject_reason LIKE '% Date') AS bad_date,
        count(*) FILTER (reject_reason LIKE '% card_id') AS bad_card_id,
        count(*) FILTER (reject_reason = '-' AND use_chip IS NULL) AS no_chip,
        count(*) FILTER (reject_reason = '-' AND fails_zip) AS bad_zip,
        count(*) FILTER (reject_reason = '-' AND fails_state) AS no_state,
        count(*) FILTER (reject_reason = '-' AND (merchant_state IS NOT NULL OR merchant_city = 'ONLINE'))
            AS with_state,
        count(load_error) FILTER (reject_reason = '-') = 0 AS loads
    FROM {tagged_rows} FULL JOIN (SELECT DISTINCT file_id FROM {files}) USING (file_id)
    GROUP BY file_id
)"""


TAGGED = tagged_sql("raw_transactions")
ACCEPTED = f"(SELECT * FROM {TAGGED} WHERE reject_reason = '-')"
SUBMITTED_FILES = file_counts_sql(TAGGED, "raw_transactions")
ALL_FILES = file_counts_sql(TAGGED, "input_files")
INPUT_FILES = f"(SELECT * FROM {ALL_FILES} SEMI JOIN input_files USING (file_id))"
LOADED = f"(SELECT * FROM {ACCEPTED} WHERE file_id IN (SELECT file_id FROM {SUBMITTED_FILES} WHERE loads))"

EXPECTED_NAMES = f"string_split('{FIELDS}', ', ')"

# Each landed file with its records as lists of fields; the first record is the header.
LANDED = r"""(
    SELECT *, list_transform(records[1], lambda name: lower(name)) AS names
    FROM (
        SELECT substr(object_key, 10) AS file_id, size_bytes,
            CASE WHEN length(object_key) > 109 THEN 'MERCHANT_ID INVALID' ELSE 'RECEIVED' END AS status,
            list_transform(
                list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'), lambda x: x <> ''),
                lambda line: list_transform(
                    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                    lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                )
            ) AS records
        FROM landing_objects WHERE starts_with(object_key, 'rawFiles/') AND NOT ends_with(object_key, '/')
    )
)"""

READABLE = f"(SELECT * FROM {LANDED} WHERE names = {EXPECTED_NAMES})"
_CELLS = ", ".join(
    f"nullif(cells[{n}], '') AS {name}"
    for n, name in enumerate(FIELDS.split(", "), start=1)
)
PARSED = f"(SELECT file_id, {_CELLS} FROM (SELECT file_id, unnest(records[2:]) AS cells FROM {READABLE}))"

# Final status of each landed file after all three pipeline stages.
FINISHED = f"""(
    SELECT * EXCLUDE (status),
        CASE WHEN failed_step IS NULL THEN 'INGESTION COMPLETE'
             WHEN failed_step = 'name' THEN status ELSE 'FAILED DUE TO ERROR' END AS status,
        CASE WHEN coalesce(failed_step, 'report') = 'report' THEN accepted_rows ELSE 0 END AS loaded_rows
    FROM (
        SELECT *,
            CASE WHEN status <> 'RECEIVED' THEN 'name' WHEN loads IS NULL THEN 'read'
                 WHEN NOT loads THEN 'load' WHEN merchant_name IS NULL THEN 'report' END AS failed_step
        FROM (SELECT file_id, status FROM {LANDED})
        LEFT JOIN (SELECT * FROM {file_counts_sql(tagged_sql(PARSED), READABLE)} WHERE length(file_id) <= 100) USING (file_id)
        LEFT JOIN {MERCHANTS} USING (merchant_id)
    )
)"""

NEXT_JOB_ID = "(SELECT coalesce(max(job_id), 0) FROM job_info) + row_number() OVER (ORDER BY file_id)"
REPORT_NAME = r"regexp_replace(file_id, '\.csv$', '') || '.pdf'"


def zero_if_null(columns: str) -> str:
    return ", ".join(f"coalesce({name}, 0) AS {name}" for name in columns.split(", "))


def reports(file_counts: str) -> str:
    """Build a subquery of report data for each file in ``file_counts`` with a known merchant."""
    return f"""(
    SELECT file_id, merchant_id, replace(merchant_name, ' ', '_') AS merchant_name,
        replace(business_type, ' ', '_') AS business_type, merchant_state, {REPORT_NAME} AS report_name,
        {ROW_COUNTS}, {REASON_COUNTS}
    FROM {file_counts} JOIN {MERCHANTS} USING (merchant_id)
)"""
