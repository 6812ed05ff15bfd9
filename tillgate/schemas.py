"""Column lists and explicit schemas. No reader in the library infers a schema."""

# Fields of a submitted CSV file, in the required header order.
FIELDS = (
    "id",
    "date",
    "client_id",
    "card_id",
    "amount",
    "use_chip",
    "merchant_id",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "errors",
)

# Columns of the transactions table, and the types of its non-string columns.
STORED_COLUMNS = (*FIELDS, "reject_reason")
STORED_TYPES = {"id": "bigint", "date": "timestamp_ntz", "amount": "double"}


def build_ddl_schema(
    columns: tuple[str, ...], types: dict[str, str] | None = None
) -> str:
    """Build a DDL schema string. Columns default to ``string`` unless overridden in ``types``."""
    return ", ".join(
        f"{column} {(types or {}).get(column, 'string')}" for column in columns
    )


SUBMISSION_SCHEMA = build_ddl_schema(FIELDS)
TAGGED_SCHEMA = build_ddl_schema(STORED_COLUMNS, {"amount": "double"})
STORED_SCHEMA = build_ddl_schema(STORED_COLUMNS, STORED_TYPES)
SUBMITTED_ROWS_SCHEMA = (
    f"file_id string, line_no bigint, arrived_at timestamp_ntz, {SUBMISSION_SCHEMA}"
)
LISTING_SCHEMA = "object_key string, modified_at timestamp_ntz, size_bytes bigint"

SUMMARY_COLUMNS = ("label", "valid_count", "invalid_count")
SUMMARY_SCHEMA = build_ddl_schema(
    SUMMARY_COLUMNS, {"valid_count": "bigint", "invalid_count": "bigint"}
)

# Schemas of the Parquet tables in a data directory.
TABLE_SCHEMAS = {
    "raw_transactions": SUBMITTED_ROWS_SCHEMA,
    "resent_transactions": SUBMITTED_ROWS_SCHEMA,
    "stored_transactions": STORED_SCHEMA,
    "input_files": "file_id string, arrived_at timestamp_ntz",
    "landing_objects": f"{LISTING_SCHEMA}, body string",
    "bucket_objects": LISTING_SCHEMA,
    "job_info": "job_id bigint, status string, time_updated date, file_id string",
    "job_events": "job_id bigint, seq bigint, status string, changed_at timestamp_ntz",
    "merchant_info": "merchant_id string, merchant_name string, business_type string, merchant_state string",
    "merchant_contacts": "contact_id bigint, merchant_id string, email string",
    "mcc_codes": "mcc_code string, description string",
    "fraud_labels": "id bigint, is_fraud boolean",
}
