from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, dense_rank, desc, spark_partition_id

from starlift.operators import cleaning
from starlift.operators.ids import with_new_ids
from starlift.operators.incremental import count_filtered_rows, filter_first_deliveries
from starlift.operators.joins import fits_broadcast, lookup_join
from starlift.operators.ranking import with_dense_rank
from starlift.plans.feeds import auto_typed_feed
from starlift.schemas import SALES_CELLS
from tests.support import model
from tests.support.compare import assert_same_rows, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return skewed rows with two hot keys, null and 1, whose exact duplicates each make up a third."""
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id END AS key"
    return spark.range(30_000, numPartitions=24).selectExpr(key_expr)


@pytest.fixture
def table(spark):
    return spark.range(20_000).selectExpr("nullif(id div 2, 0) AS key", "id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_null_safe_join(skewed, table, how, no_broadcast):
    lookup_df = table.withColumnRenamed("key", "other")
    expected = skewed.join(lookup_df, col("key").eqNullSafe(col("other")), how).drop(
        "other"
    )
    assert collect_sorted_tuples(
        lookup_join(skewed, table, ["key"], how)
    ) == collect_sorted_tuples(expected)


def test_salted_lookup_spreads_hot_keys(spark, skewed, table, no_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(skewed, table, ["key"])
        partition_sizes = [
            size
            for _, size in collect_sorted_tuples(
                joined.groupBy(spark_partition_id()).count()
            )
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_only_sources_of_known_small_size_are_broadcast(spark):
    small_df = spark.range(1000)
    large_df = spark.range(10**9)
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id bigint")
    assert fits_broadcast(small_df.groupBy("id").count())
    assert not fits_broadcast(large_df.filter("id < 5"))
    assert not fits_broadcast(small_df.union(unknown_size_df))


def test_filter_first_deliveries_keeps_duplicates_within_source_file(spark):
    rows = [
        ("b", 1, None),
        ("a", 1, None),
        ("a", 1, None),
        ("b", 1, 2),
        ("a", None, None),
    ]
    incoming_df = spark.createDataFrame(rows, "source_file string, x int, y int")
    existing_df = spark.createDataFrame([(None, None), (9, 9)], "x int, y int")
    new_df = filter_first_deliveries(incoming_df, ["x", "y"], known=existing_df)
    assert collect_sorted_tuples(new_df) == [
        ("a", 1, None),
        ("a", 1, None),
        ("b", 1, 2),
    ]
    assert collect_sorted_tuples(count_filtered_rows(incoming_df, new_df)) == [
        ("a", 3, 2, 1),
        ("b", 2, 1, 1),
    ]


@pytest.mark.parametrize("partitions", [1, 8, 100])
def test_new_ids_are_unique_and_exceed_existing_max(spark, partitions):
    df = with_new_ids(spark.range(1000, numPartitions=partitions), "new", above=2**40)
    ids = [value for (value,) in collect_sorted_tuples(df, "new")]
    assert len(set(ids)) == 1000 and min(ids) > 2**40


def test_dense_rank_matches_window_function(spark, no_broadcast):
    totals = spark.range(500).selectExpr(
        "nullif(id % 3, 0) AS year", "id", "id * id % 17 AS total"
    )
    window_rank = dense_rank().over(Window.partitionBy("year").orderBy(desc("total")))
    ranked = with_dense_rank(totals, ["year"], "total", "rank")
    assert collect_sorted_tuples(ranked) == collect_sorted_tuples(
        totals.withColumn("rank", window_rank)
    )


def test_duplicate_normalized_headers_keep_first_column(spark):
    df = spark.createDataFrame([("a", "b", "c")], ["Ciudad", "CIUDAD", "Nº. caja"])
    cleaned_df = df.transform(cleaning.normalize_headers).transform(
        cleaning.drop_repeated_columns
    )
    assert cleaned_df.first().asDict() == {"ciudad": "a", "no_caja": "c"}


def test_type_inference_requires_seventy_percent_of_all_rows(spark):
    columns = {
        "seven": ["1.0"] * 7 + ["x"] * 3,
        "six": ["1"] * 6 + [None] * 4,
        "halves": ["1", " 2.5"] * 5,
        "rooms": ["2D"] * 8 + ["VIP"] * 2,
        "flags": ["True", "false"] * 5,
        "holed": ["true"] * 9 + [None],
        "fecha": ["3/4/2024"] * 7 + ["x"] * 3,
        "label": ["3/4/2024"] * 10,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), list(columns))
    first, *_, last = cleaning.apply_inferred_types(df, list(columns)).collect()
    assert tuple(first) == (
        1,
        "1",
        1.0,
        "2D",
        1,
        "true",
        datetime(2024, 4, 3),
        "3/4/2024",
    )
    assert tuple(last) == (None, None, 2.5, "VIP", 0, None, None, "3/4/2024")


def test_auto_typed_feed_infers_column_types(spark, small_data):
    typed_df = auto_typed_feed(spark, small_data)
    expected_types = {
        "tipo_sala": "string",
        "ano": "bigint",
        "precio_boleto_cop": "double",
        "fecha_funcion": "timestamp_ntz",
        "etl_archivo_fuente": "string",
    }
    assert expected_types.items() <= dict(typed_df.dtypes).items()
    feed = model.table(small_data, "wide_sales")
    cleaned = {
        column: [model.clean(row[column]) for row in feed] for column in SALES_CELLS
    }
    values = {
        column: model.cast_to_inferred_type(column, cleaned[column])
        for column in cleaned
    }
    assert_same_rows(
        typed_df,
        [
            row | {column: values[column][i] for column in values}
            for i, row in enumerate(feed)
        ],
    )
