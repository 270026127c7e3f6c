"""List, archive and restore files in the drop folder (landing zone) for incoming data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from starlift.functions.text import STAGING_PREFIX, dataset_of, get_staging_table_name
from starlift.sources.filesystem import resolve_filesystem, qualify_path
from starlift.workspace import materialize

# Supported file extensions, and the subfolder that files are moved to once loaded.
EXTENSIONS = ("csv", "xlsx", "xls", "json")
ARCHIVE = "procesados"

_LISTING_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_ns", pa.int64()),
    ]
)
# Columns that distinguish versions of a file delivered under the same name.
FILE_VERSION_KEY = _LISTING_SCHEMA.names
_ENTRIES_PER_BATCH = 10_000


class DropFolder:
    """A landing folder on storage accessible to the application and all executors.

    If a file's name already exists in the archive, it is archived to a unique subfolder, or
    overwrites the existing file if `replace_archived` is set. `prefix` is the staging table prefix.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        prefix: str = STAGING_PREFIX,
        replace_archived: bool = False,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.prefix = prefix
        self.replace_archived = replace_archived

    def create(self) -> DropFolder:
        """Create the folder if it does not exist."""
        filesystem, root = resolve_filesystem(self.path)
        filesystem.create_dir(root)
        return self

    def fill(self, files: DataFrame) -> int:
        """Restore files from a snapshot of `file_path` and `file_bytes`, and return the count."""
        self.create()
        return _for_each_file(
            files.select("file_path", "file_bytes"), self.path, _write_file
        )

    def listing(self) -> DataFrame:
        """List the top-level files matching `EXTENSIONS`. Re-evaluated on every action.

        Spark's file sources cannot produce this listing: they skip empty files and names starting
        with `_` or `.`, and they recurse into the archive. A single task lists the names, then
        sizes and modification times are fetched in parallel. No file is opened.
        """
        name = col("file_path")
        return (
            self.spark.range(1, numPartitions=1)
            .mapInArrow(partial(_list_entries, self.path), "file_path string")
            .repartition(self.spark.sparkContext.defaultParallelism, name)
            .mapInArrow(
                partial(_stat_files, self.path), from_arrow_schema(_LISTING_SCHEMA)
            )
            .select(
                name,
                dataset_of(name).alias("dataset"),
                lower(regexp_extract(name, r"\.([^.]*+)\z", 1)).alias("extension"),
                get_staging_table_name(dataset_of(name), self.prefix).alias(
                    "staging_table"
                ),
                "size_bytes",
                "modified_ns",
            )
            .where(col("extension").isin(*EXTENSIONS))
        )

    def manifest(self) -> DataFrame:
        """Materialize a point-in-time snapshot of `listing`."""
        return materialize(self.listing(), "manifest")

    def unchanged(self, manifest: DataFrame) -> DataFrame:
        """Filter `manifest` to files that still exist with the same size and modification time."""
        return manifest.mapInArrow(
            partial(_filter_unchanged, self.path), manifest.schema
        )

    def archive(self, manifest: DataFrame) -> int:
        """Move the files in `manifest` to `ARCHIVE` and return the number moved. Idempotent.

        Files modified since they were listed are left for the next load.
        """
        filesystem, root = resolve_filesystem(self.path)
        filesystem.create_dir(f"{root}/{ARCHIVE}")
        move_file = partial(_archive_file, self.replace_archived)
        return _for_each_file(manifest.select(FILE_VERSION_KEY), self.path, move_file)


FileAction = Callable[[fs.FileSystem, str, dict[str, Any]], bool]


def _for_each_file(files: DataFrame, folder: str, action: FileAction) -> int:
    """Apply `action` to every file on the executors and count the calls that return True."""
    counts = files.mapInArrow(
        partial(_apply_file_action, folder, action), "files bigint"
    )
    return counts.agg(F.sum("files")).first()[0] or 0


def _apply_file_action(
    folder: str, action: FileAction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        processed_count = sum(
            action(filesystem, root, file) for file in batch.to_pylist()
        )
        yield pa.record_batch({"files": [processed_count]})


def _write_file(filesystem: fs.FileSystem, root: str, file: dict[str, Any]) -> bool:
    *parent_dirs, _ = path_parts = file["file_path"].split("/")
    if ".." in path_parts:
        raise ValueError(f"{file['file_path']} points outside the drop folder")
    if parent_dirs:
        filesystem.create_dir("/".join([root, *parent_dirs]))
    with filesystem.open_output_stream(
        "/".join([root, *path_parts]), compression=None
    ) as stream:
        stream.write(file["file_bytes"])
    return True


def _archive_file(
    replace: bool, filesystem: fs.FileSystem, root: str, file: dict[str, Any]
) -> bool:
    if not _is_unchanged(filesystem, root, file):
        return False
    name = file["file_path"]
    folder = f"{root}/{ARCHIVE}"
    if (
        not replace
        and filesystem.get_file_info(f"{folder}/{name}").type != fs.FileType.NotFound
    ):
        folder = f"{folder}/{uuid4().hex}"
        filesystem.create_dir(folder)
    filesystem.move(f"{root}/{name}", f"{folder}/{name}")
    return True


def _is_unchanged(filesystem: fs.FileSystem, root: str, file: dict[str, Any]) -> bool:
    info = filesystem.get_file_info(f"{root}/{file['file_path']}")
    return (info.size, info.mtime_ns) == (file["size_bytes"], file["modified_ns"])


def _filter_unchanged(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        unchanged = [
            _is_unchanged(filesystem, root, file) for file in batch.to_pylist()
        ]
        yield batch.filter(pa.array(unchanged, pa.bool_()))


def _list_entries(
    folder: str, trigger: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _ in trigger:
        names = _iter_entry_names(*resolve_filesystem(folder))
        while chunk := list(islice(names, _ENTRIES_PER_BATCH)):
            yield pa.record_batch({"file_path": chunk})


def _iter_entry_names(filesystem: fs.FileSystem, root: str) -> Iterator[str]:
    """Iterate over the entry names in `root`. Only local or mounted folders are listed lazily."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return (entry.name for entry in os.scandir(root))
    return (info.base_name for info in filesystem.get_file_info(fs.FileSelector(root)))


def _stat_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the name, size and modification time of each entry that is a file."""
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        paths = [f"{root}/{name}" for name in batch["file_path"].to_pylist()]
        infos = filesystem.get_file_info(paths)
        if files := [
            (info.base_name, info.size, info.mtime_ns) for info in infos if info.is_file
        ]:
            yield pa.record_batch(list(zip(*files)), schema=_LISTING_SCHEMA)
