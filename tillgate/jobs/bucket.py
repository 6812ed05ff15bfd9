"""Access to the zones and tables that the jobs store under one root directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, row_number

from tillgate import zones
from tillgate.operators.ledger import JOB_COUNTERS, REPORT_COLUMNS, claimed_status
from tillgate.plans.workspace import materialize
from tillgate.schemas import TABLE_SCHEMAS, build_ddl_schema
from tillgate.sources.keyed_table import KeyedTable
from tillgate.sources.objects import open_store
from tillgate.sources.submissions import Submissions, read_files
from tillgate.sources.transactions import TransactionTable

_BIGINT_COLUMN_TYPES = dict.fromkeys(
    ("job_id", "document_job_id", "size_bytes", "loaded_rows", *JOB_COUNTERS), "bigint"
)
_TIMESTAMP_COLUMN_TYPES = dict.fromkeys(("changed_at", "modified_at"), "timestamp_ntz")

# Additional job metadata: status change time, origin, source upload, failed step and row counts.
_JOB_DETAIL_COLUMNS = (
    "changed_at",
    "origin",
    "modified_at",
    "size_bytes",
    "failed_step",
    *JOB_COUNTERS,
    "loaded_rows",
)
LEDGER_SCHEMA = f"{TABLE_SCHEMAS['job_info']}, {build_ddl_schema(_JOB_DETAIL_COLUMNS, _BIGINT_COLUMN_TYPES | _TIMESTAMP_COLUMN_TYPES)}"
REPORTS_SCHEMA = build_ddl_schema(
    ("job_id", "file_id", "merchant_id", *REPORT_COLUMNS), _BIGINT_COLUMN_TYPES
)
DELIVERY_DETAIL_COLUMNS = (
    "document_key",
    "document_job_id",
    "recipient",
    "mail_key",
    "subject",
)
DELIVERIES_SCHEMA = build_ddl_schema(
    ("job_id", *DELIVERY_DETAIL_COLUMNS), _BIGINT_COLUMN_TYPES
)


class Bucket:
    """The zones and tables under ``root``. Concurrent jobs on the same bucket are not supported.

    Registered files are read from the input zone, unless ``parsed`` provides pre-parsed submissions.
    """

    def __init__(
        self, spark: SparkSession, root: str, parsed: Submissions | None = None
    ):
        self.spark = spark
        self.store = open_store(spark, root)
        self.root = self.store.root
        self.ledger = KeyedTable(
            spark, self.table_path("ledger"), LEDGER_SCHEMA, ["job_id"]
        )
        self.reports = KeyedTable(
            spark, self.table_path("reports"), REPORTS_SCHEMA, ["job_id"]
        )
        self.deliveries = KeyedTable(
            spark, self.table_path("deliveries"), DELIVERIES_SCHEMA, ["job_id"]
        )
        self.transactions = TransactionTable(spark, self.table_path("transactions"))
        self._parsed = parsed

    def table_path(self, name: str) -> str:
        return f"{self.root}/{zones.TABLES}{name}"

    def jobs_in(self, *statuses: str) -> DataFrame:
        """Return the jobs currently in any of ``statuses``, materialized so the ledger is read only once."""
        return materialize(self.ledger.read().filter(col("status").isin(*statuses)))

    def job_events(self) -> DataFrame:
        """Return the ledger's full status history in the schema expected by ``operators.monitoring``."""
        seq = (
            row_number()
            .over(Window.partitionBy("job_id").orderBy("batch_no"))
            .cast("bigint")
            - 1
        )
        return self.ledger.history().select(
            "job_id", seq.alias("seq"), "status", "changed_at"
        )

    def record(self, jobs: DataFrame) -> DataFrame:
        """Upsert jobs into the ledger with ``changed_at`` set to the current UTC time, and return the written rows."""
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        return self.ledger.merge(
            jobs.withColumn("changed_at", lit(now).cast("timestamp_ntz"))
        )

    def claim(self, jobs: DataFrame) -> DataFrame:
        """Mark pending ledger jobs as in progress, and return all of ``jobs`` with their current status."""
        pending_jobs = jobs.filter(claimed_status().isNotNull())
        if not pending_jobs.isEmpty():
            self.record(pending_jobs.withColumn("status", claimed_status()))
        return jobs.withColumn("status", coalesce(claimed_status(), "status"))

    def submissions(self, jobs: DataFrame) -> Submissions:
        """Return the readable files for ``jobs``, along with their rows."""
        return (
            self._parsed.only(jobs)
            if self._parsed
            else read_files(self.store, jobs, zones.INPUT)
        )
