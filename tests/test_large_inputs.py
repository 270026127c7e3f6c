"""Query plan and scalability tests for inputs too large to broadcast. All rows are synthetic."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, spark_partition_id

from starlift.landing import staging
from starlift.operators import cleaning
from starlift.operators.incremental import filter_first_deliveries
from starlift.operators.inference import infer_types
from starlift.operators.joins import lookup_join, prefilter_history
from starlift.schemas import DIMENSION_TABLES
from starlift.sources.tables import read_table, read_tables
from starlift.streaming.base import StreamJob
from starlift.streaming.replay import replay
from starlift.warehouse.dimensions import THEATER
from starlift.warehouse.lookups import LOOKUPS
from starlift.workspace import Scratch
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import FIXED_TIMESTAMP, make_fact, write_star_schema


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_compact_lookup_join_coalesces_partitions_with_limited_memory(spark):
    session = spark.newSession()
    num_cores = session.sparkContext.defaultParallelism
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 40 * num_cores)
    df = session.range(20_000)
    lookup_df = session.range(10_000).withColumn("found", lit(1))
    joined_df = lookup_join(df, lookup_df, ["id"], compact=True).withColumn(
        "task", spark_partition_id()
    )
    result = joined_df.toArrow()
    assert (len(result), result["found"].null_count) == (20_000, 10_000)
    assert len(result["task"].unique()) <= num_cores


def test_filter_first_deliveries_sorts_by_hash_before_keys(spark):
    df = spark.createDataFrame(
        [("b", "x"), ("a", "x"), ("b", None)], ["source_file", "key"]
    )
    filtered_df = filter_first_deliveries(df, ["key"])
    assert set(re.findall(r"Sort \[(\w+)#", get_physical_plan(filtered_df))) == {
        "_groupingexpression"
    }
    assert {*collect_sorted_tuples(filtered_df)} == {("a", "x"), ("b", None)}


def test_replay_emits_micro_batches_in_order_with_bounded_file_sizes(spark, store):
    batch_stats = []

    class RowCountJob(StreamJob):
        name = "counter"

        def transform(self, stream):
            return stream.select("id", "_metadata.file_name")

        def commit(self, batch, label):
            file_stats_df = batch.groupBy("file_name").agg(
                count("*"), F.min("id"), F.max("id")
            )
            batch_stats.append(list(zip(*file_stats_df.collect()))[1:])

    replay(spark.range(450_000, numPartitions=1), "id", RowCountJob(store))
    assert len(batch_stats) == 3
    total_rows = 0
    for row_counts, min_ids, max_ids in batch_stats:
        assert max(row_counts) <= 100_000
        assert (min(min_ids), max(max_ids) + 1) == (
            total_rows,
            total_rows + sum(row_counts),
        )
        total_rows += sum(row_counts)
    assert total_rows == 450_000


def test_prefilters_history_when_batch_is_too_large_to_broadcast(spark, no_broadcast):
    history_df = spark.range(50_000).selectExpr(
        "nullif(id, 0) AS x", "string(id % 7) AS y"
    )
    batch_df = spark.range(0, 50_000, 100).selectExpr(
        "int(nullif(id, 0)) AS x", "string(id % 7) AS y"
    )
    filtered_rows = collect_sorted_tuples(
        prefilter_history(history_df, batch_df, ["x", "y"])
    )
    assert {*collect_sorted_tuples(batch_df)} <= {*filtered_rows}
    assert len(filtered_rows) < 600


def test_rooms_with_same_number_are_aggregated_before_sorting(spark):
    rooms_df = spark.createDataFrame(
        [
            (9, 1, FIXED_TIMESTAMP, None),
            (7, 1, FIXED_TIMESTAMP, None),
            (3, 1, FIXED_TIMESTAMP, "a.csv"),
            (4, 2, FIXED_TIMESTAMP, "b.csv"),
        ],
        "room_id bigint, room_number int, created_at timestamp_ntz, source_file string",
    )
    oldest_df = LOOKUPS[2].oldest({"dim_room": rooms_df}, qualified=False)
    assert "HashAggregate" in get_physical_plan(oldest_df).rpartition("Sort [")[2]
    assert collect_sorted_tuples(oldest_df, "numero_sala", "id_sala.*") == [
        (1, None, None, 7),
        (2, FIXED_TIMESTAMP, "b.csv", 4),
    ]


def test_duplicate_candidate_members_are_aggregated_before_sorting(
    spark, empty_data, no_broadcast
):
    columns = ["source_file", *THEATER.attributes, *THEATER.identity]
    sales_df = spark.range(10**9).selectExpr(
        *(f"string(id % 3) AS {name}" for name in columns)
    )
    members_df = THEATER.members_named(
        sales_df, read_table(spark, empty_data, THEATER.table)
    )
    assert (
        "HashAggregate"
        in get_physical_plan(members_df).partition("Range (")[0].rpartition("Sort [")[2]
    )


def test_large_lookups_do_not_recompute_cleaned_records(spark, tmp_path, no_broadcast):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    records_df = spark.range(1, numPartitions=1).select(
        lit("a.csv").alias("file_path"),
        lit(datetime(2020, 1, 1)).cast("timestamp_ntz").alias("etl_fecha_carga"),
        expr("map('numero_sala', '1') AS cells"),
        lit(["id_sala"]).alias("added_ids"),
    )
    dimensions = read_tables(
        spark, write_star_schema(tmp_path / "star", [make_fact(1)]), DIMENSION_TABLES
    )
    with Scratch(spark) as scratch:
        result_df = staging._lookup_dimension_ids(
            records_df.mapInArrow(count_scans, records_df.schema), dimensions, scratch
        )
        assert [row.cells for row in result_df.collect()] == [
            {"numero_sala": "1", "id_sala": "1"}
        ]
    assert (
        scan_count.value == 2
    )  # One scan for files with lookups and one for files without.


@pytest.mark.parametrize(
    "texts, expected",
    [
        (["0", "12", "7", None], ("integer", True)),
        (["007", "12"], ("integer", False)),
        (["+7", "-3", "1e3"], ("integer", False)),
        ([".5", "9" * 19], ("double", True)),
        (["1.5", "2", "3", "x"], ("double", False)),
        (["2D", "VIP", None], ("string", True)),
        (["a", "b "], ("string", False)),
        (["a", "nan"], ("string", False)),
        (["TRUE", "false"], ("flag", False)),
        (["3/4/2024", "2024-04-03"], ("timestamp", False)),
    ],
)
def test_only_columns_that_need_no_cleaning_are_marked_verbatim(spark, texts, expected):
    cells_df = spark.range(1).select(
        lit("fecha").alias("column_name"), explode(lit(texts)).alias("raw_text")
    )
    assert collect_sorted_tuples(
        infer_types(cells_df, []), "inferred_type", "verbatim"
    ) == [expected]


def test_shuffled_lookup_join_avoids_key_copies_and_sorting(spark, no_broadcast):
    df = spark.range(100).selectExpr("int(nullif(id % 2, 0)) AS x", "'k' AS y")
    lookup_df = spark.range(2).selectExpr(
        "nullif(id, 0) AS x", "'k' AS y", "id AS value"
    )
    joined_df = lookup_join(df, lookup_df, ["x", "y"])
    assert not re.search(r"struct\(|Sort", get_physical_plan(joined_df))
    assert collect_sorted_tuples(joined_df.groupBy("value").count()) == [
        (0, 50),
        (1, 50),
    ]


def test_deduplication_limits_distinct_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_ROWS_PER_TASK", 100, raising=False)
    df = spark.range(9000).selectExpr(
        "id AS line_no", "IF(id < 6000, id div 2, NULL) AS cell"
    )
    deduped_df = cleaning.drop_repeated_rows(df, ["cell"], "line_no")
    assert collect_sorted_tuples(deduped_df) == [
        *((2 * cell, cell, 2) for cell in range(3000)),
        (6000, None, 3000),
    ]
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                deduped_df.groupBy(spark_partition_id()).count()
            )
        )
        <= 100
    )
