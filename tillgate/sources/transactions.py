"""The typed transactions table, updated atomically per file."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillgate.plans.joins import semi_join
from tillgate.schemas import STORED_COLUMNS, STORED_SCHEMA
from tillgate.sources.keyed_table import KeyedTable
from tillgate.sources.objects import open_store
from tillgate.sources.tables import empty_table

_ROWS_SCHEMA = f"{STORED_SCHEMA}, file_id string, load_id string"
_LOADS_SCHEMA = "file_id string, loaded boolean, load_id string, files_in_load bigint, accepted_rows bigint, unloadable_rows bigint"
_GENERATION = "generation"


class TransactionTable:
    """Transactions partitioned by load id, with a control table that maps each file to its current load.

    Each load appends rows under a new id, and only rows referenced by the control table are visible. Readers
    therefore never see a partial load, and reloading a file replaces its rows without rewriting those of other files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._store = open_store(spark, path)

    def read(self) -> DataFrame:
        """Return the current rows, with the thirteen stored columns and ``file_id``.

        Loads whose files are all still current are filtered on ``load_id`` alone. Only partially superseded loads
        also need a join on ``file_id``.
        """
        generation = self._generation()
        if not self._store.has_folder(f"{generation}/rows"):
            return empty_table(self.spark, _ROWS_SCHEMA).drop("load_id")
        rows = self.spark.read.schema(_ROWS_SCHEMA).parquet(
            f"{self._store.root}/{generation}/rows"
        )
        loaded_files = self._loads(generation).read().filter("loaded")
        loads = loaded_files.groupBy("load_id").agg(
            (count("*") == F.max("files_in_load")).alias("whole")
        )
        intact_rows, mixed_rows = (
            rows.join(loads.filter(predicate), "load_id", "left_semi")
            for predicate in ("whole", "NOT whole")
        )
        return intact_rows.unionByName(
            semi_join(mixed_rows, loaded_files, "file_id", "load_id")
        ).drop("load_id")

    def refused_files(self) -> DataFrame:
        """Return the files whose latest load was rejected, with the number of rows that failed type conversion."""
        rejected_files = self._loads(self._generation()).read().filter("NOT loaded")
        return rejected_files.select("file_id", "accepted_rows", "unloadable_rows")

    def replace_files(self, rows: DataFrame, files: DataFrame) -> None:
        """Replace the contents of the ``files`` marked ``loaded`` with ``rows``.

        The remaining ``files`` are recorded as rejected and keep their existing rows.
        """
        self.prepare(rows, files)(files)

    def prepare(self, rows: DataFrame, files: DataFrame) -> Callable[[DataFrame], None]:
        """Run the write phase of ``replace_files`` and return its commit function.

        The commit function may be called with a subset of the ``loaded`` files.
        """
        return self._prepare(self._generation(), rows, files)

    def import_history(self, historical_rows: DataFrame) -> None:
        """Import rows that were loaded before files were tracked. Their ``file_id`` is null."""
        untracked_columns = {"file_id": lit(None).cast("string"), "loaded": lit(True)}
        self.replace_files(
            historical_rows.withColumns(untracked_columns),
            self.spark.range(1, numPartitions=1).withColumns(untracked_columns),
        )

    def merge_loads(self) -> None:
        """Compact the current rows into one load in a new folder, so that readers no longer list earlier loads."""
        generation = uuid.uuid4().hex
        files = self._loads(self._generation()).read()
        self._prepare(generation, self.read(), files)(files)
        self._store.write(_GENERATION, [generation.encode()])

    def _prepare(
        self, generation: str, rows: DataFrame, files: DataFrame
    ) -> Callable[[DataFrame], None]:
        load_id = uuid.uuid4().hex
        rows.select(*STORED_COLUMNS, "file_id").write.parquet(
            f"{self._store.root}/{generation}/rows/load_id={load_id}"
        )
        load_metadata = {
            "load_id": lit(load_id),
            "files_in_load": lit(files.filter("loaded").count()),
        }

        def commit(files_to_commit: DataFrame) -> None:
            resolved_rejections = files_to_commit.filter("loaded").withColumn(
                "loaded", lit(False)
            )
            self._loads(generation).merge(
                files_to_commit.withColumns(load_metadata), removals=resolved_rejections
            )

        return commit

    def _loads(self, generation: str) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self._store.root}/{generation}/loads",
            _LOADS_SCHEMA,
            ["file_id", "loaded"],
        )

    def _generation(self) -> str:
        if not self._store.find(_GENERATION):
            return "first"
        with self._store.open(_GENERATION) as generation_file:
            return generation_file.read().decode()
