"""Read and write each file's three CSV outputs: ``validFiles/{file_id}/``, ``rejectFiles/{file_id}/`` and its summary.

An output consists of one or more part files, each with a header, so large files can be written in parallel. Part names
are derived from line numbers, so a rerun overwrites the same objects. The first part is always written, even if there
are no rows, and stale parts from an earlier, longer version are overwritten with only a header.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from tillgate import zones
from tillgate.functions import csv_text
from tillgate.functions.names import build_output_prefix
from tillgate.functions.rules import is_accepted
from tillgate.functions.values import integer_divide
from tillgate.plans.joins import semi_join
from tillgate.plans.tasks import repartition_across_cores
from tillgate.schemas import (
    STORED_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_SCHEMA,
    TAGGED_SCHEMA,
    build_ddl_schema,
)
from tillgate.sources import objects
from tillgate.sources.objects import ObjectStore

LINES_PER_PART_FILE = 100_000

# Small part files are combined into batches of about this size before being passed to Spark.
_BATCH_BYTES = 2 << 20


def write_row_outputs(
    store: ObjectStore,
    tagged_rows: DataFrame,
    files: DataFrame,
    piece_lines: int = LINES_PER_PART_FILE,
    only_zone: str | None = None,
) -> DataFrame:
    """Overwrite the accepted and rejected outputs of each file in ``files``, in a single pass over its rows.

    ``only_zone`` optionally names a column of ``files`` that selects which zone to write for each entry. Returns the
    ``file_id``, ``zone``, ``object_key`` and ``error`` of the part files that could not be written.
    """
    lines = tagged_rows.select(
        build_output_prefix(
            when(is_accepted(), zones.VALID).otherwise(zones.REJECT)
        ).alias("folder"),
        integer_divide("line_no", piece_lines).alias("piece"),
        col("line_no").alias("position"),
        csv_text.format_line(STORED_COLUMNS).alias("content"),
    )
    return _overwrite_outputs(
        store, lines, files, [zones.VALID, zones.REJECT], STORED_COLUMNS, only_zone
    )


def write_summary_outputs(
    store: ObjectStore,
    summary: DataFrame,
    files: DataFrame,
    only_zone: str | None = None,
) -> DataFrame:
    """Write each file's ``summary`` rows, ordered by ``position``. Otherwise behaves like ``write_row_outputs``."""
    lines = summary.select(
        build_output_prefix(zones.SUMMARY).alias("folder"),
        lit(0).alias("piece"),
        "position",
        csv_text.format_line(SUMMARY_COLUMNS).alias("content"),
    )
    return _overwrite_outputs(
        store, lines, files, [zones.SUMMARY], SUMMARY_COLUMNS, only_zone
    )


def read_output(spark: SparkSession, root: str, zone: str, file_id: str) -> DataFrame:
    """Read one file's output in a zone without listing or reading other files' folders."""
    folder = objects.escape_glob_path(
        root + objects.open_store(spark, root).relative_path(f"{zone}{file_id}/")
    )
    return (
        _build_csv_reader(spark, zone)
        .csv(folder)
        .select(lit(file_id).alias("file_id"), "*")
    )


def read_outputs(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """Read all outputs in a zone, using each output's folder name as ``file_id``.

    Part files are listed and read on the executors. Spark's CSV source would collect every path on the driver and skip
    folders whose names start with ``_`` or ``.``.
    """
    store = objects.open_store(spark, root)
    schema = StructType.fromDDL(_get_zone_schema(zone))
    keys = objects.list_objects(spark, store, zone).filter(
        col("object_key").rlike(r"/[^/_.][^/]*\.csv\z")
    )
    part_files = keys.select(
        regexp_extract("object_key", f"(?s)^{zone}(.*)/", 1).alias("file_id"),
        "object_key",
    )
    repartitioned = repartition_across_cores(
        part_files,
        "object_key",
        min_tasks=int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    rows = repartitioned.mapInArrow(
        partial(_read_part_files, store, schema.names),
        build_ddl_schema(("file_id", *schema.names)),
    )
    return rows.select(
        "file_id",
        *[
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ],
    )


def _read_part_files(
    store: ObjectStore, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for file_id, key in zip(
            batch["file_id"].to_pylist(), batch["object_key"].to_pylist(), strict=True
        ):
            body = store.read(key)
            table = _parse_part_file(body, names)
            buffer += table.add_column(
                0, "file_id", pa.repeat(pa.scalar(file_id, pa.string()), len(table))
            ).to_batches()
            buffered_bytes += len(body)
            if buffer and buffered_bytes >= _BATCH_BYTES:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _parse_part_file(body: bytes, names: list[str]) -> pa.Table:
    """Parse a part file into string columns, skipping the header. Empty fields become null."""
    types = dict.fromkeys(names, pa.string())
    if not body.partition(b"\n")[2]:
        return pa.Table.from_batches([], pa.schema(types))
    return csv.read_csv(
        pa.BufferReader(body),
        csv.ReadOptions(
            column_names=names, skip_rows=1, block_size=len(body), use_threads=False
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=types, null_values=[""], strings_can_be_null=True
        ),
    )


def _get_zone_schema(zone: str) -> str:
    return SUMMARY_SCHEMA if zone == zones.SUMMARY else TAGGED_SCHEMA


def _build_csv_reader(spark: SparkSession, zone: str):
    return spark.read.schema(_get_zone_schema(zone)).options(
        header=True, multiLine=True, lineSep="\n", **csv_text.CSV_OPTIONS
    )


def _build_part_file_key(part_number: Column) -> Column:
    digits = part_number.cast("string")
    padded_number = lpad(digits, greatest(length(digits), lit(5)), "0")
    return concat("folder", lit("part-"), padded_number, lit(".csv")).alias(
        "object_key"
    )


def _overwrite_outputs(
    store: ObjectStore,
    lines: DataFrame,
    files: DataFrame,
    target_zones: list[str],
    header: Sequence[str],
    only_zone: str | None,
) -> DataFrame:
    if only_zone:
        folders = files.filter(col(only_zone).isin(target_zones)).select(
            build_output_prefix(col(only_zone)).alias("folder")
        )
        lines = semi_join(lines, folders, "folder")
    else:
        folders = files.select(
            explode(array(*[build_output_prefix(zone) for zone in target_zones])).alias(
                "folder"
            )
        )
    part_keys = folders.select(_build_part_file_key(lit(0)))
    new_zone = not any(map(store.has_folder, target_zones))
    if not new_zone:
        existing_parts = objects.list_folders(store, folders).filter(
            col("object_key").endswith(".csv")
        )
        part_keys = part_keys.unionByName(existing_parts.select("object_key"))
    chunks = lines.select(_build_part_file_key(col("piece")), "position", "content")
    chunks = chunks.unionByName(
        part_keys.withColumn("content", lit("")), allowMissingColumns=True
    )
    failures = objects.write_objects(
        store, chunks, preamble=",".join(header) + "\n", new_zone=new_zone
    )
    zone, file_id = (
        regexp_extract("object_key", "(?s)([^/]*/)(.*)/", group) for group in (1, 2)
    )
    return failures.withColumns({"file_id": file_id, "zone": zone})
