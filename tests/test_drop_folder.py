from pyspark.sql.functions import spark_partition_id

from starlift.sources.drop_folder import FILE_VERSION_KEY, DropFolder
from tests.support.compare import collect_sorted_tuples


def test_listing_reads_file_metadata_across_multiple_partitions(spark, tmp_path):
    files = [tmp_path / f"{index:02d}.csv" for index in range(40)]
    for size, file in enumerate(files):
        file.write_text("x" * size)
    (tmp_path / "folder.csv").mkdir()
    (tmp_path / "notes.txt").touch()
    listing_df = DropFolder(spark, str(tmp_path)).listing()
    expected = [
        (file.name, file.stat().st_size, file.stat().st_mtime_ns) for file in files
    ]
    assert collect_sorted_tuples(listing_df, *FILE_VERSION_KEY) == expected
    assert listing_df.select(spark_partition_id()).distinct().count() > 1
