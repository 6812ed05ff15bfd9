"""Read any number of submitted CSV files in a single query plan, as rows of twelve string fields.

Headers are validated per file. A file with an invalid header produces no rows and does not affect other files.
"""

import codecs
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    first,
    get,
    isnull,
    left,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    posexplode_outer,
    substr,
    when,
)

from tillgate import zones
from tillgate.functions import csv_text
from tillgate.functions.values import prevent_inlining
from tillgate.plans.joins import lookup_join, semi_join
from tillgate.plans.tasks import flat_map, repartition_across_cores
from tillgate.plans.workspace import (
    new_scratch_dir,
    materialize,
    materialize_with_count,
)
from tillgate.sources.objects import (
    SCHEME_AND_HOST,
    ObjectStore,
    escape_glob_path,
    open_store,
    uri_to_path,
)

# Paths that Spark will not skip as hidden, decompress, or misinterpret as a glob or URI.
_PLAIN_PATH = re.compile(
    r"(?:/[A-Za-z0-9][\w .+-]*)+(?<=\.csv)", re.ASCII | re.IGNORECASE
)

# By default, Spark lists up to this many paths on the driver. Above that, it launches one task per path.
_FEW_FILES_THRESHOLD = 32
# Files up to this size do not benefit from being split.
MAX_WHOLE_FILE_BYTES = 4 << 20
_FILES_PER_BATCH = 8


class Submissions(NamedTuple):
    """``files`` holds each readable file's ``file_id``; ``rows`` holds ``file_id``, ``line_no`` and the CSV fields."""

    files: DataFrame
    rows: DataFrame

    def only(self, selected_files: DataFrame) -> "Submissions":
        """Filter to ``selected_files``. The IDs are materialized so that Spark can decide whether to broadcast them."""
        files = materialize(
            semi_join(self.files.select("file_id"), selected_files, "file_id")
        )
        return Submissions(files, semi_join(self.rows, files, "file_id"))


def filter_zone_files(listing: DataFrame, zone: str = zones.LANDING) -> DataFrame:
    """Filter a listing to the files in a zone, adding the key without its zone prefix as ``file_id``."""
    key = col("object_key")
    files = listing.filter(key.startswith(zone) & ~key.endswith("/"))
    return files.withColumn("file_id", substr(key, lit(len(zone) + 1)))


def has_valid_header() -> Column:
    return csv_text.is_valid_header(csv_text.extract_header("body"))


def parse_bodies(files: DataFrame) -> Submissions:
    """Parse files whose full contents are in the ``body`` column."""
    valid_files = files.filter(has_valid_header())
    records = posexplode(csv_text.split_records(csv_text.strip_header("body"))).alias(
        "index", "record"
    )
    numbered_lines = valid_files.select("file_id", records).withColumn(
        "line_no", col("index").cast("bigint") + 1
    )
    return Submissions(valid_files.select("file_id"), _parse_records(numbered_lines))


def read_files(
    store: ObjectStore,
    files: DataFrame,
    zone: str,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> Submissions:
    """Read and parse the current contents of each distinct file in ``files`` from a zone.

    Spark's text source splits large files across tasks, but holds every path on the driver. Unless there are only a
    few files, those up to ``whole_bytes`` in size are therefore read directly by the tasks that hold their IDs.

    ``line_no`` starts at 1 in the first split and skips ahead at each subsequent split, so it identifies and orders a
    file's rows without a sort. A file that is missing or still fails after retries is treated as unreadable.
    """
    file_ids = repartition_across_cores(files.select("file_id"), "file_id").distinct()
    if (
        len(files.select("file_id").take(_FEW_FILES_THRESHOLD + 1))
        <= _FEW_FILES_THRESHOLD
    ):
        return _scan(store, file_ids, zone)
    is_large = isnull("line_no")
    lines, _, large_file_count = materialize_with_count(
        _read_small_file_records(store, file_ids, zone, whole_bytes), count_if(is_large)
    )
    small_submissions = Submissions(
        lines.filter("line_no = 0").select("file_id"),
        _parse_records(lines.filter("line_no > 0")),
    )
    if not large_file_count:
        return small_submissions
    large_submissions = _scan(store, lines.filter(is_large).select("file_id"), zone)
    return Submissions(
        small_submissions.files.unionByName(large_submissions.files),
        small_submissions.rows.unionByName(large_submissions.rows),
    )


def _read_small_file_records(
    store: ObjectStore, file_ids: DataFrame, zone: str, whole_bytes: int
) -> DataFrame:
    """Read records of small files with a valid header (line 0). A large file yields one row with null ``line_no``."""

    def read_body(file_id: str) -> Iterator[tuple]:
        if entry := store.find(zone + file_id):
            is_small = entry.size_bytes <= whole_bytes
            yield file_id, (
                store.read(zone + file_id).removeprefix(codecs.BOM_UTF8) + b"\n"
                if is_small
                else None
            )

    bodies = flat_map(
        file_ids,
        partial(_read_or_skip, store, read_body),
        "file_id string, body binary",
        _FILES_PER_BATCH,
    )
    text = make_valid_utf8(col("body").cast("string"))
    records = bodies.select(
        "file_id", prevent_inlining(csv_text.split_records(text)).alias("records")
    )
    valid_or_large_files = records.filter(
        isnull("records") | csv_text.is_valid_header(get("records", 0))
    )
    lines = valid_or_large_files.select(
        "file_id", posexplode_outer("records").alias("line_no", "record")
    )
    return lines.withColumn("line_no", col("line_no").cast("bigint"))


def _read_or_skip(
    store: ObjectStore, produce: Callable[[str], Iterator[tuple]], file_id: str
) -> list[tuple]:
    """Return the row that ``produce`` yields for a file, or no rows if it still fails after retries."""
    rows = []
    store.lasting_error(lambda: rows.extend(produce(file_id)))
    return rows


def _scan(store: ObjectStore, file_ids: DataFrame, zone: str) -> Submissions:
    """Read the given files with Spark's text source."""
    try:
        file_paths = _resolve_readable_paths(store, file_ids, zone, copy_all=False)
        lines = _read_lines(file_paths)
    except (Py4JJavaError, PySparkException):
        # One unreadable file fails the entire scan. Copy the files individually to isolate the failures.
        file_paths = _resolve_readable_paths(store, file_ids, zone, copy_all=True)
        lines = _read_lines(file_paths)

    file_window = Window.partitionBy("source").orderBy("split")
    splits = materialize(
        lines.groupBy("source", "split")
        .agg(
            F.min("place").alias("first"),
            F.min(when(col("is_header"), col("place"))).alias("header"),
        )
        .withColumns(
            {
                "good": first(expr("header = first")).over(file_window),
                "start": first("split").over(file_window),
            }
        )
        .filter("good")
        .withColumn("path", uri_to_path("source"))
        .join(file_paths, "path")
        .select("file_id", "source", "split", "first", "start")
    )
    line_no = expr("split - start + place - first + int(split > start)")
    numbered_lines = lookup_join(
        lines, splits, ["source", "split"], "inner"
    ).withColumn("line_no", line_no)
    return Submissions(
        splits.filter("split = start").select("file_id"),
        _parse_records(numbered_lines.filter("line_no > 0")),
    )


def _resolve_readable_paths(
    store: ObjectStore, file_ids: DataFrame, zone: str, copy_all: bool
) -> DataFrame:
    """Resolve a Spark-readable path for each file: the original, or a safely named copy in shared scratch storage."""
    staging_store = open_store(
        file_ids.sparkSession, new_scratch_dir(file_ids.sparkSession)
    )

    def resolve_path(file_id: str) -> Iterator[tuple]:
        uri = store.root + (path := store.relative_path(zone + file_id))
        if not store.find(zone + file_id):
            return
        if copy_all or not _PLAIN_PATH.fullmatch(path):
            staging_key = uuid.uuid4().hex
            store.export(zone + file_id, staging_store, staging_key)
            uri = f"{staging_store.root}/{staging_key}"
        yield file_id, uri, posixpath.normpath(re.sub(SCHEME_AND_HOST, "", uri))

    return materialize(
        flat_map(
            file_ids,
            partial(_read_or_skip, store, resolve_path),
            "file_id string, uri string, path string",
        )
    )


def _read_lines(file_paths: DataFrame) -> DataFrame:
    """Read non-empty lines, with a ``place`` column that increments within each ``split`` of a ``source``.

    Collects one path per file on the driver, which the scan's file index has to hold anyway.
    """
    escaped_paths = [
        escape_glob_path(uri)
        for uri in file_paths.select("uri").toArrow()["uri"].to_pylist()
    ]
    text = file_paths.sparkSession.read.option("recursiveFileLookup", True).text(
        escaped_paths, lineSep="\n"
    )
    lines = text.filter(~col("value").isin("", "\r")).selectExpr(
        "_metadata.file_path AS source",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "make_valid_utf8(value) AS line",
    )
    records = lines.withColumn(
        "record", expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )
    is_header = when(
        lower(left("record", lit(3))).contains("id"), csv_text.is_valid_header("record")
    )
    return materialize(records.withColumn("is_header", is_header).drop("line"))


def _parse_records(records: DataFrame) -> DataFrame:
    tokenized = records.select(
        "file_id", "line_no", csv_text.split_fields("record").alias("fields")
    )
    return tokenized.withColumn("row", csv_text.to_raw_row("fields")).select(
        "file_id", "line_no", "row.*"
    )
