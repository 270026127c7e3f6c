from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from starlift.landing.load import Load
from starlift.landing.staging import STAGED_ROWS
from starlift.operators.ranges import split_into_ranges
from starlift.schemas import DIMENSION_TABLES, FACTS, SCHEMAS
from starlift.sources.drop_folder import DropFolder
from starlift.sources.tables import read_tables
from starlift.streaming.base import UpsertTable
from starlift.streaming.loads import FolderStream, NewKeysStream
from starlift.streaming.monitors import DailyOccupancy, FilmRanking
from starlift.warehouse.tables import Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    FIXED_TIMESTAMP,
    make_fact,
    make_film,
    make_dataframe,
    write_star_schema,
)


@pytest.fixture
def dimensions(spark, tmp_path):
    facts = [make_fact(1), make_fact(2, "2020-04-01")]
    films = [make_film(1, "A"), make_film(2, "B"), make_film(3, "C")]
    data_dir = write_star_schema(tmp_path / "star", facts, dim_film=films)
    return read_tables(spark, data_dir, DIMENSION_TABLES)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends facts to an input directory and returns a stream over it."""
    input_dir = str(tmp_path / "inbox")

    def append_facts(*facts):
        make_dataframe(spark, FACTS, facts).write.mode("append").parquet(input_dir)
        return spark.readStream.schema(SCHEMAS[FACTS]).parquet(input_dir)

    return append_facts


@pytest.mark.parametrize("job_type", [DailyOccupancy, FilmRanking])
def test_restart_after_post_commit_crash_does_not_double_count(
    store, dimensions, arrive, job_type
):
    class CrashAfterCommitJob(job_type):
        def commit(self, batch, label):
            super().commit(batch, label)
            raise ConnectionError

    with pytest.raises(StreamingQueryException):
        CrashAfterCommitJob(store, dimensions).catch_up(arrive(make_fact(1, tickets=5)))
    job = job_type(store, dimensions)
    job.catch_up(arrive(make_fact(2, tickets=7)))
    assert collect_sorted_tuples(job.read(), "tickets") == [(12,)]


def test_late_arriving_facts_remove_and_restore_ranked_titles(
    store, dimensions, arrive
):
    job = FilmRanking(store, dimensions, top=2)

    def ingest_and_get_march_ranking(*facts):
        job.catch_up(arrive(*facts))
        return collect_sorted_tuples(
            job.read().filter("month(month_start) = 3"), "title", "ticket_rank"
        )

    initial_facts = [
        make_fact(1, tickets=9),
        make_fact(2, tickets=5, film_id=2),
        make_fact(3, "2020-04-01"),
    ]
    assert ingest_and_get_march_ranking(*initial_facts) == [("A", 1), ("B", 2)]
    assert ingest_and_get_march_ranking(make_fact(4, tickets=7, film_id=3)) == [
        ("A", 1),
        ("C", 2),
    ]
    assert ingest_and_get_march_ranking(make_fact(5, tickets=2, film_id=3)) == [
        ("A", 1),
        ("B", 2),
        ("C", 1),
    ]
    assert collect_sorted_tuples(job.read())[-1] == (date(2020, 4, 1), "A", 50, 1)


def test_folder_stream_resumes_batch_interrupted_after_staging(spark, store, tmp_path):
    folder = DropFolder(spark, tmp_path / "drop").create()
    (tmp_path / "drop" / "caja.csv").write_text("total\n5\n")
    warehouse = Warehouse.reset(store)
    interrupted_job = FolderStream(Load(folder, warehouse, should_stop=lambda: True))
    with pytest.raises(StreamingQueryException, match="LoadStopped"):
        interrupted_job.catch_up(interrupted_job.arrivals())

    job = FolderStream(Load(folder, warehouse))
    job.catch_up(job.arrivals())
    assert collect_sorted_tuples(job.audit(), "status", "times_loaded") == [
        ("loaded", 1)
    ]
    assert store.read(STAGED_ROWS).count() == 1
    assert folder.manifest().isEmpty()


def test_delivery_can_span_micro_batches(spark, store, tmp_path):
    job = NewKeysStream(store)
    input_dir = str(tmp_path / "inbox")
    for batch_files in (["1/a.csv"], ["1/a.csv", "2/a.csv"]):
        rows = [
            {"source_file": name, "received_at": FIXED_TIMESTAMP, "id_sala": 1}
            for name in batch_files
        ]
        make_dataframe(spark, "keyed_sales", rows).write.mode("append").parquet(
            input_dir
        )
        job.catch_up(spark.readStream.schema(SCHEMAS["keyed_sales"]).parquet(input_dir))
    assert collect_sorted_tuples(job.audit()) == [
        ("1/a.csv", 2, 2, 0, 1),
        ("2/a.csv", 1, 0, 1, 0),
    ]


def test_folder_stream_loads_nothing_from_empty_folder(spark, store, tmp_path):
    job = FolderStream(
        Load(DropFolder(spark, tmp_path / "drop").create(), Warehouse.reset(store))
    )
    job.catch_up(job.arrivals())
    assert job.audit().count() == 0


def test_compaction_preserves_upserts(spark, store):
    table = UpsertTable(store, "latest", ["key"], compact_after=2)
    for updates in ([(1, 1), (None, 1)], [(1, 2)], [(2, 3)], [(1, None)]):
        with store.transaction() as txn:
            table.update(txn, spark.createDataFrame(updates, "key int, value int"))
    assert collect_sorted_tuples(table.read()) == [(None, 1), (1, None), (2, 3)]
    assert len(store.writes("latest")) == 2


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], [[]]),
        ([4, 4], [[4, 4]]),
        ([10, 9, 9, 9, 1, 100, 20, 3], [[1, 3], [9, 9, 9, 10], [20, 100]]),
    ],
)
def test_split_into_ranges_covers_all_rows_in_order(spark, values, expected):
    history_df = spark.createDataFrame([(value,) for value in values], "at int")
    range_dfs = split_into_ranges(history_df, "at")
    assert [
        [value for (value,) in collect_sorted_tuples(df)] for df in range_dfs
    ] == expected
