"""Backfill a streaming job by replaying historical data in its original order."""

from __future__ import annotations

from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame

from starlift.operators.ranges import split_into_ranges
from starlift.sources.filesystem import resolve_filesystem
from starlift.streaming.base import StreamJob
from starlift.workspace import new_temp_path, side_by_side

# A row group is read by one task, so a few large files would leave most cores idle in each batch.
_ROWS_PER_FILE = 100_000


def replay(
    history_df: DataFrame, order_column: str, job: StreamJob, num_batches: int = 3
) -> None:
    """Split the history into ordered batches and feed them to `job` through a watched directory.

    The job resumes for each batch and stops after processing it. When the history is stored in
    order, each batch reads only a subset of its files. All batches are therefore written
    concurrently next to the watched directory, then moved into it one at a time.
    """
    spark = history_df.sparkSession
    temp_dir = new_temp_path(spark, "replay")
    writers = [
        partial(
            batch_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet,
            f"{temp_dir}/{index}",
        )
        for index, batch_df in enumerate(
            split_into_ranges(history_df, order_column, num_batches)
        )
    ]
    side_by_side(spark, *writers)
    filesystem, root = resolve_filesystem(temp_dir)
    filesystem.create_dir(f"{root}/inbox")
    for index in range(len(writers)):
        for file_info in filesystem.get_file_info(fs.FileSelector(f"{root}/{index}")):
            if file_info.extension == "parquet":
                filesystem.move(file_info.path, f"{root}/inbox/{file_info.base_name}")
        job.catch_up(
            spark.readStream.schema(history_df.schema).parquet(f"{temp_dir}/inbox")
        )
