"""Upserts on plain Parquet for incrementally updated tables: the ledger, reports and streaming results."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructType

from tillgate.plans.groups import last_per_key
from tillgate.plans.joins import anti_join
from tillgate.sources.objects import open_store
from tillgate.sources.tables import empty_table

_MANIFEST_FILE = "head.json"
# Within a batch, an upsert takes precedence over a delete of the same key.
_VERSION_ORDER_COLUMNS = ("batch_no", "present")


class _Segment(NamedTuple):
    """A folder of changes up to batch ``number``. A segment in ``tier`` 0 holds a single merge."""

    number: int
    tier: int
    folder: str


class KeyedTable:
    """A table with one row per key, stored as batches of changes. Concurrent writers are not supported.

    Each merge writes a new segment and commits atomically by updating a small manifest. Every ``fan_in`` segments in
    a tier are compacted into one segment in the next, so the merge cost and the number of segments to read grow only
    logarithmically with the number of batches. Segments are immutable, so a DataFrame returned by ``read`` remains a
    consistent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        fan_in: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._stored_schema = (
            StructType(list(self.schema))
            .add("batch_no", "long")
            .add("present", "boolean")
        )
        self._store = open_store(spark, path)
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        """Return the current snapshot. The oldest segment, which holds most rows, is filtered but not deduplicated."""
        segments = self._runs()
        df = self._scan(segments[:1])
        if len(segments) > 1:
            changes = self._scan(segments[1:])
            latest = (
                last_per_key(changes, self.keys, _VERSION_ORDER_COLUMNS)
                if len(segments) > 2
                else changes
            )
            df = anti_join(df, changes, *self.keys).unionByName(latest)
        return self._visible(df)

    def history(self) -> DataFrame:
        """Return every row ever merged, with the ``batch_no`` of its merge."""
        segments, root = self._runs(), self._store.root
        df = self._scan(segments[-1:])
        if len(segments) > 1:
            reader = self.spark.read.schema(
                StructType(list(self._stored_schema)).add("attempt", "string")
            )
            commits = self.spark.read.text(f"{root}/log").select(
                substring_index("value", "=", -1).alias("attempt")
            )
            committed_rows = (
                reader.parquet(f"{root}/merges")
                .join(commits, "attempt", "left_semi")
                .drop("attempt")
            )
            df = df.unionByName(
                committed_rows.filter(col("batch_no") < segments[-1].number)
            )
        return df.filter("present").drop("present")

    def last_batch(self) -> DataFrame:
        """Return the rows written by the latest merge."""
        return self._visible(self._scan(self._runs()[-1:]))

    def next_number(self) -> int:
        return max((segment.number + 1 for segment in self._runs()), default=0)

    def has_batch(self, number: int) -> bool:
        return number < self.next_number()

    def merge(
        self,
        updates: DataFrame,
        removals: DataFrame | None = None,
        number: int | None = None,
    ) -> DataFrame:
        """Delete the keys in ``removals``, then upsert ``updates``. Returns the rows as written.

        Columns missing from ``updates`` are set to null. Reusing the latest batch ``number`` replaces that batch, so
        streaming jobs pass their batch ID to make replays idempotent.
        """
        number = self.next_number() if number is None else number
        segments = [segment for segment in self._runs() if segment.number != number]
        if segments and segments[-1].number > number:
            raise ValueError(f"The table at {self.path} is already past batch {number}")
        changes = updates.withColumn("present", lit(True))
        if removals is not None and segments:
            tombstones = removals.select(*self.keys, lit(False).alias("present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        new_segment = self._write(
            changes.withColumn("batch_no", lit(number)), number, 0
        )
        if segments and segments[-1].tier == 0:
            self._store.write(
                f"log/{segments[-1].number}", [segments[-1].folder.encode()]
            )
        self._store.write(
            _MANIFEST_FILE,
            [json.dumps([*self._folded(segments), new_segment]).encode()],
        )
        return self._visible(self._scan([new_segment]))

    def _folded(self, segments: list[_Segment]) -> list[_Segment]:
        while (
            len(segments) >= self._fan_in
            and segments[-self._fan_in].tier == segments[-1].tier
        ):
            latest = last_per_key(
                self._scan(segments[-self._fan_in :]), self.keys, _VERSION_ORDER_COLUMNS
            )
            segments = [
                *segments[: -self._fan_in],
                self._write(latest, segments[-1].number, segments[-1].tier + 1),
            ]
        return segments

    def _write(self, df: DataFrame, number: int, tier: int) -> _Segment:
        segment = _Segment(
            number,
            tier,
            f"{'folded' if tier else 'merges'}/attempt={number:012d}-{uuid.uuid4().hex}",
        )
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        cast_exprs = [
            f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._stored_schema
        ]
        df.selectExpr(*cast_exprs).write.parquet(self._location(segment))
        return segment

    def _location(self, segment: _Segment) -> str:
        return f"{self._store.root}/{segment.folder}"

    def _runs(self) -> list[_Segment]:
        if not self._store.find(_MANIFEST_FILE):
            return []
        with self._store.open(_MANIFEST_FILE) as manifest:
            return [_Segment(*entry) for entry in json.load(manifest)]

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return empty_table(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self._location, segments))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter("present").drop("batch_no", "present")
