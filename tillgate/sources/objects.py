"""List, write and manage objects under a root folder on the executors, using DataFrames of keys.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and its writers choose their own
file names. Neither behavior suits a merchant upload bucket, so tasks access it through Arrow file systems.
"""

import errno
import io
import logging
import os
import posixpath
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)

from tillgate.plans.tasks import flat_map, repartition_across_cores
from tillgate.plans.workspace import materialize, materialize_with_count
from tillgate.schemas import LISTING_SCHEMA

log = logging.getLogger(__name__)

_BUFFER_BYTES = 1 << 16
_RETRY_DELAYS_SECONDS = (0, 0.05, 0.5, 2)
SCHEME_AND_HOST = "^[^/:]*:(//[^/]*)?"
_PROBE_KEY = "tables/write-probe"

# Escape markers for object keys that are not valid paths. The first marks a path component that would otherwise be
# empty, "." or "..", or that names both a file and a folder. The second marks a component that exceeds the file
# system's length limit and continues at the next folder level.
LITERAL_NAME, NAME_GOES_ON = "\x1e", "\x1f/"
_MAX_NAME_BYTES = 255


class ListingEntry(NamedTuple):
    """One row of an object listing. Folder keys end with ``/``; timestamps are UTC."""

    object_key: str
    modified_at: datetime | None
    size_bytes: int


class ObjectStore:
    """Key-based access to objects under the URI ``root``. Instances can be serialized for use in tasks."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        if self.root.startswith("file:"):
            self._files, self._base = (
                fs.LocalFileSystem(),
                "/" + self.root.removeprefix("file:").lstrip("/"),
            )
        else:
            self._files, self._base = fs.FileSystem.from_uri(
                self.root.replace("s3a://", "s3://", 1)
            )
        self._is_mounted = self._files.type_name == "local"
        self._has_real_folders = self._files.type_name in ("local", "hdfs")

    def relative_path(self, key: str) -> str:
        """Return a key's path relative to the root, escaped if it would be invalid or resolve outside the root."""
        components = (
            [self._storable(name) for name in key.removesuffix("/").split("/")]
            if key
            else []
        )
        default_path = "".join(f"/{name}" for name in components)
        leaf_type = fs.FileType.Directory if key.endswith("/") else fs.FileType.File
        if (
            len(components) < 2
            or not self._has_real_folders
            or self._type_at(default_path) == leaf_type
        ):
            return default_path
        path = f"/{components[0]}"
        for depth, name in enumerate(components[1:], start=2):
            path = f"{path}/{name}"
            expected_type = (
                leaf_type if depth == len(components) else fs.FileType.Directory
            )
            has_conflict = self._type_at(path) not in (
                expected_type,
                fs.FileType.NotFound,
            )
            if has_conflict or self._type_at(path + LITERAL_NAME) == expected_type:
                path += LITERAL_NAME
        return path

    def _type_at(self, relative_path: str) -> fs.FileType:
        return self._files.get_file_info(self._base + relative_path).type

    def _storable(self, name: str) -> str:
        if name in ("", ".", ".."):
            return name + LITERAL_NAME
        if len(name.encode()) > _MAX_NAME_BYTES and self._has_real_folders:
            return NAME_GOES_ON.join(
                self._storable(name[start : start + 60])
                for start in range(0, len(name), 60)
            )
        return name

    def _path(self, key: str) -> str:
        return self._base + self.relative_path(key)

    def _listed(self, info: fs.FileInfo) -> ListingEntry:
        key = (
            info.path[len(self._base) + 1 :]
            .replace(NAME_GOES_ON, "")
            .replace(LITERAL_NAME, "")
        )
        modified_at = info.mtime and info.mtime.replace(tzinfo=None)
        return ListingEntry(
            key if info.is_file else f"{key}/", modified_at, info.size or 0
        )

    def find(self, key: str) -> ListingEntry | None:
        """Return the object's listing entry, or None if it does not exist."""
        info = self._files.get_file_info(self._path(key))
        return self._listed(info) if info.is_file else None

    def has_folder(self, folder: str) -> bool:
        return (
            self._type_at(self.relative_path(folder and folder.removesuffix("/") + "/"))
            == fs.FileType.Directory
        )

    def entries(self, folder: str, recursive: bool = False) -> Iterator[ListingEntry]:
        selector = fs.FileSelector(
            self._path(folder), allow_not_found=True, recursive=recursive
        )
        return map(self._listed, self._files.get_file_info(selector))

    def children(self, folder: str) -> Iterator[tuple]:
        """Yield a folder's immediate child paths for ``walk``, with file metadata if it needs no extra lookup.

        Mounted folders are streamed, so no task holds the full listing in memory or has to stat every file.
        """
        path = self._path(folder)
        if not self._is_mounted:
            for info in self._files.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                yield info.path, *(
                    self._listed(info) if info.is_file else (None, None, None)
                )
        elif self.has_folder(folder):
            with os.scandir(path) as dir_entries:
                yield from ((entry.path, None, None, None) for entry in dir_entries)

    def walk(self, path: str, *metadata) -> Iterator[ListingEntry]:
        """Yield listing entries for one result of ``children`` and all of its descendants."""
        if metadata[0] is not None:
            yield ListingEntry(*metadata)
        elif (info := self._files.get_file_info(path)).type != fs.FileType.NotFound:
            descendants = (
                []
                if info.is_file
                else self._files.get_file_info(
                    fs.FileSelector(path, True, recursive=True)
                )
            )
            yield from map(self._listed, [info, *descendants])

    def open(self, key: str) -> io.BufferedReader:
        return io.BufferedReader(
            self._files.open_input_file(self._path(key)), _BUFFER_BYTES
        )

    def read(self, key: str) -> bytes:
        with self._files.open_input_file(self._path(key)) as stream:
            return stream.read()

    @contextmanager
    def _publishing(self, key: str, new_zone: bool = False) -> Iterator[str]:
        """Yield a temporary path, then atomically publish it as ``key``, so a failed task leaves no partial object."""
        target = (
            new_zone and self._is_mounted and self._path_in_new_folder(key)
        ) or self._path(key)
        folder = posixpath.dirname(target)
        self._make_folder(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        yield temp_path
        self._files.move(temp_path, target)

    def _path_in_new_folder(self, key: str) -> str | None:
        """Create a key's parent folder without checking for conflicts. Returns the key's path, or None on failure."""
        path = "/".join([self._base, *map(self._storable, key.split("/"))])
        try:
            os.mkdir(posixpath.dirname(path).encode())
        except (OSError, ValueError):
            return None
        return path

    def _make_folder(self, path: str) -> None:
        """Create a folder if missing. On a mount, mkdir locks the parent for all tasks even if the folder exists."""
        if not self._is_mounted:
            self._files.create_dir(path)
        elif not os.path.isdir(path.encode()):
            os.makedirs(path.encode(), exist_ok=True)

    def _create(self, path: str) -> io.BufferedWriter | pa.NativeFile:
        return (
            open(path.encode(), "wb")
            if self._is_mounted
            else self._files.open_output_stream(path, compression=None)
        )

    def write(self, key: str, chunks: Iterable[bytes], new_zone: bool = False) -> None:
        """Write or overwrite an object.

        ``new_zone`` indicates that nothing has been removed from the key's top-level folder, so an escaped name can
        only exist there alongside its unescaped form. The object's folder is then created without first looking up
        both names, since each lookup would block on other tasks that are creating folders.
        """
        with self._publishing(key, new_zone) as temp_path, self._create(
            temp_path
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def copy(self, key: str, new_key: str) -> None:
        with self._publishing(new_key) as temp_path:
            self._files.copy_file(self._path(key), temp_path)

    def export(self, key: str, target_store: "ObjectStore", new_key: str) -> None:
        with target_store._publishing(new_key) as temp_path:
            fs.copy_files(self._path(key), temp_path, self._files, target_store._files)

    def move(self, key: str, new_key: str) -> None:
        target = self._path(new_key)
        self._make_folder(posixpath.dirname(target))
        self._files.move(self._path(key), target)

    def lasting_error(self, operation: Callable[..., None], *args) -> str | None:
        """Run an idempotent operation on one object with retries. Returns None on success, or the last error message.

        Raises if the store is full or unreachable, so that no job is marked as failed because of a storage outage.
        """
        for delay in _RETRY_DELAYS_SECONDS:
            if delay:
                time.sleep(delay)
            try:
                operation(*args)
                return None
            except (OSError, pa.ArrowInvalid) as error:
                if getattr(error, "errno", None) in (errno.ENOSPC, errno.EDQUOT):
                    raise
                reason = f"{type(error).__name__}: {error}"
        self.write(_PROBE_KEY, [])
        log.warning("Giving up on an object under %s. %s", self.root, reason)
        return reason


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_path(uri_column: str = "_metadata.file_path") -> Column:
    """Decode a row's source file URI and strip its scheme and host."""
    decoded = url_decode(replace(uri_column, lit("+"), lit("%2B")))
    return regexp_replace(decoded, SCHEME_AND_HOST, "")


def open_store(spark: SparkSession, root: str) -> ObjectStore:
    """Open the store at ``root``. As in Spark, a path without a scheme resolves against the default file system."""
    if urlsplit(root).scheme:
        return ObjectStore(root)
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return ObjectStore(f"file:{os.path.abspath(root)}")
    return ObjectStore(f"{default_fs.rstrip('/')}/{root.lstrip('/')}")


def list_folders(store: ObjectStore, folders: DataFrame) -> DataFrame:
    """List the contents of each folder in the single-column DataFrame ``folders``."""
    return flat_map(
        repartition_across_cores(folders, *folders.columns),
        store.entries,
        LISTING_SCHEMA,
    )


def list_objects(
    spark: SparkSession, store: ObjectStore, folder: str = ""
) -> DataFrame:
    """Materialize a recursive listing, including folders. One task lists the top level; all tasks traverse it."""
    root_folder = spark.range(1, numPartitions=1).select(lit(folder).alias("folder"))
    children = flat_map(root_folder, store.children, f"path string, {LISTING_SCHEMA}")
    return materialize(
        flat_map(repartition_across_cores(children, "path"), store.walk, LISTING_SCHEMA)
    )


def write_objects(
    store: ObjectStore, chunks: DataFrame, preamble: str = "", new_zone: bool = False
) -> DataFrame:
    """Write or overwrite one object per ``object_key``: the preamble, then each ``content`` ordered by ``position``.

    ``position`` is optional when every object has one chunk. Each task buffers one object at a time to allow retries.
    See ``ObjectStore.write`` for ``new_zone``. Returns the ``object_key`` and ``error`` of the objects that could not
    be written.
    """
    sort_columns = [
        name for name in ("object_key", "position") if name in chunks.columns
    ]
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Keys share long prefixes, so sorting by their hash first is much faster.
    sorted_chunks = repartition_across_cores(
        chunks, "object_key", min_tasks=num_partitions
    ).sortWithinPartitions(xxhash64("object_key"), *sort_columns)

    def write_partition(batches):
        for key, group in groupby(_concat_parts_by_key(batches), itemgetter(0)):
            content = [preamble.encode(), *map(itemgetter(1), group)]
            if error := store.lasting_error(store.write, key, content, new_zone):
                yield pa.record_batch({"object_key": [key], "error": [error]})

    contents = sorted_chunks.select("object_key", col("content").cast("binary"))
    return materialize_with_count(
        contents.mapInArrow(write_partition, "object_key string, error string")
    )[0]


def raise_on_write_failures(failures: DataFrame) -> None:
    """Raise if a writer reported failures. Intended for callers with no ledger to record per-file failures."""
    if failure := failures.first():
        raise OSError(
            f"Could not write {failure.object_key}, and perhaps more. {failure.error}"
        )


def _concat_parts_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Concatenate each batch's contents by key, so that Python handles one value per object instead of per line."""
    for batch in batches:
        key_runs = pc.run_end_encode(batch["object_key"])
        contents = batch["content"]
        grouped = pa.ListArray.from_arrays(
            [0, *key_runs.run_ends.to_pylist()], contents
        )
        concatenated = pc.binary_join(grouped, pa.scalar(b"", contents.type))
        yield from zip(
            key_runs.values.to_pylist(), concatenated.to_pylist(), strict=True
        )
