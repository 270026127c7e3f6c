from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, count_distinct, isnotnull

from starlift.operators.ids import with_new_ids
from starlift.quality.audit import audit_star
from starlift.schemas import FACTS, FEED_IDS, ID_COLUMNS, SCHEMAS, STAR_TABLES
from starlift.sources.tables import read_table
from starlift.warehouse.dimensions import DIMENSIONS, FILM, THEATER
from starlift.warehouse.keyed import REJECTED_KEYED_SALES, load_keyed_sales
from starlift.warehouse.sync import DELIVERY_AUDIT, load_dimension, sync_feed
from starlift.warehouse.tables import Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import (
    FIXED_TIMESTAMP,
    delivery,
    make_fact,
    make_dataframe,
    make_sale,
    write_star_schema,
)


def sync(warehouse, *rows, in_order=False):
    feed_df = make_dataframe(warehouse.spark, "wide_sales", rows)
    deliveries_df = feed_df.select("source_file").distinct() if in_order else None
    return sync_feed(
        warehouse, feed_df, deliveries=deliveries_df, loaded_at=FIXED_TIMESTAMP
    )


def test_sync_preserves_existing_rows_and_constraints(spark, store, awkward_data):
    warehouse = Warehouse.adopt(store, awkward_data, copy=[FACTS, "dim_film"])
    existing_rows = {
        name: collect_sorted_tuples(df) for name, df in warehouse.tables().items()
    }
    violation_columns = ["table_name", "repeated_ids", "limit_breaks"]
    violations_before = collect_sorted_tuples(
        audit_star(warehouse.tables()), *violation_columns
    )
    sync_feed(
        warehouse,
        read_table(spark, awkward_data, "wide_sales"),
        loaded_at=FIXED_TIMESTAMP,
    )

    assert (
        collect_sorted_tuples(audit_star(warehouse.tables()), *violation_columns)
        == violations_before
    )
    for name in STAR_TABLES:
        assert {*existing_rows[name]} < {*collect_sorted_tuples(warehouse.table(name))}
        assert ", ".join(map(" ".join, warehouse.table(name).dtypes)) == SCHEMAS[name]
    for name in ("dim_film", "dim_theater", "dim_room", FACTS):
        assert (
            collect_sorted_tuples(warehouse.loaded_rows(name), ID_COLUMNS[name])[0][0]
            > existing_rows[name][-1][0]
        )
    room_audit_df = warehouse.loaded_rows("dim_room").select(
        "created_at", isnotnull("created_by"), "modified_at", "modified_by"
    )
    assert collect_sorted_tuples(room_audit_df.distinct()) == [
        (FIXED_TIMESTAMP, True, None, None)
    ]
    new_facts_audit_df = audit_star(
        warehouse.tables() | {FACTS: warehouse.loaded_rows(FACTS)}
    )
    assert new_facts_audit_df.filter("orphan_facts > 0").isEmpty()


def test_sync_keeps_in_batch_duplicates_and_appends_corrections_as_new_facts(store):
    warehouse = Warehouse.reset(store)
    duplicate_sale = make_sale(ciudad=" BOGOTA", ingreso_total_cop="1")
    first_delivery = delivery(
        "1/a.csv", make_sale(), duplicate_sale, make_sale(genero="")
    )
    assert sync(warehouse, *first_delivery)[FACTS] == 2
    insert_counts = sync(
        warehouse,
        *first_delivery,
        *delivery("2/a.csv", make_sale(precio_boleto_cop="10.005")),
    )
    assert [insert_counts[name] for name in STAR_TABLES] == [0, 0, 0, 0, 0, 1]
    assert collect_sorted_tuples(warehouse.table(FACTS), "revenue") == [
        (500,),
        (500,),
        (Decimal("500.50"),),
    ]
    rejected_rows = collect_sorted_tuples(
        warehouse.quarantine(), "line_no", "reason", "cells.genero"
    )
    assert rejected_rows == [(3, "film", "")]

    Warehouse.reset(store)
    assert all(
        df.isEmpty() for df in [*warehouse.tables().values(), warehouse.quarantine()]
    )
    assert sync(warehouse, *first_delivery)[FACTS] == 2


def test_sale_stays_quarantined_until_theater_exists_and_same_dataset_syncs(store):
    warehouse = Warehouse.reset(store)
    unknown_theater_delivery = delivery(
        "1/a.csv", make_sale(zona=None, boletos_vendidos="7")
    )
    sync(warehouse, *unknown_theater_delivery, in_order=True)
    sync(
        warehouse,
        *unknown_theater_delivery,
        *delivery("2/b.csv", make_sale()),
        in_order=True,
    )
    assert collect_sorted_tuples(warehouse.quarantine(), "source_file", "reason") == [
        ("1/a.csv", "unknown_theater")
    ]

    sync(warehouse, *delivery("3/a.json", make_sale()), in_order=True)
    assert warehouse.quarantine().isEmpty()
    assert collect_sorted_tuples(
        warehouse.loaded_rows(FACTS), "tickets", "source_file", "admitted_by"
    ) == [
        (7, "1/a.csv", "3/a.json"),
        (50, "2/b.csv", None),
    ]
    latest_audit_df = store.read(DELIVERY_AUDIT).filter("source_file = '3/a.json'")
    assert collect_sorted_tuples(
        latest_audit_df, "rows_in", "rows_present", "late_loaded"
    ) == [(1, 1, 1)]


def test_failed_fact_load_rolls_back_dimension_inserts(store, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    warehouse = Warehouse.reset(store)
    monkeypatch.setattr(warehouse, "append_facts", raise_connection_error)
    with pytest.raises(ConnectionError):
        sync(warehouse, *delivery("a.csv", make_sale()))
    assert not any(map(store.has_rows, STAR_TABLES))


def test_task_retries_do_not_lose_or_duplicate_rows(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = spark.range(50_000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    with store.transaction() as txn:
        assert txn.write("rows", with_new_ids(df, "new_id", above=0)).rows == 50_000
    counts_df = store.read("rows").agg(
        count("*"), *map(count_distinct, ["id", "new_id"])
    )
    assert collect_sorted_tuples(counts_df) == [(50_000, 50_000, 50_000)]


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.table)
def test_dimension_load_is_idempotent(spark, store, awkward_data, dimension):
    warehouse = Warehouse.adopt(store, awkward_data)
    feed_df = read_table(spark, awkward_data, "wide_sales")
    assert load_dimension(warehouse, dimension, feed_df) > 0
    assert load_dimension(warehouse, dimension, feed_df) == 0


def test_sync_skips_feed_missing_required_columns(spark, store, caplog):
    feed_df = make_dataframe(spark, "wide_sales", delivery("a.csv", make_sale())).drop(
        "zona"
    )
    assert sync_feed(Warehouse.reset(store), feed_df) == dict.fromkeys(STAR_TABLES, 0)
    assert "lacks zona" in caplog.text


def test_theater_retains_zone_from_initial_load(spark, store):
    warehouse = Warehouse.reset(store)
    feeds = [
        delivery("a.csv", make_sale(zona="Sur"), make_sale(zona="Norte")),
        delivery("b.csv", make_sale()),
    ]
    insert_counts = [
        load_dimension(warehouse, THEATER, make_dataframe(spark, "wide_sales", rows))
        for rows in feeds
    ]
    assert insert_counts == [1, 0]
    assert collect_sorted_tuples(warehouse.table("dim_theater"), "zone_name") == [
        ("Norte",)
    ]


def make_keyed_sale(source_file="a.csv", **overrides):
    ids = dict.fromkeys(FEED_IDS, 1) | {"id_fecha": 20200302}
    measures = {"boletos_vendidos": 50, "precio_boleto": "10"}
    return {"source_file": source_file} | ids | measures | overrides


def test_keyed_sales_load_is_idempotent_and_records_rejection_reasons(
    spark, store, tmp_path
):
    warehouse = Warehouse.adopt(
        store, write_star_schema(tmp_path / "star", [make_fact(40)])
    )
    rows = [
        make_keyed_sale(),
        make_keyed_sale(precio_boleto=" 11"),
        make_keyed_sale(id_sala=None),
        make_keyed_sale(boletos_vendidos=2**31),
    ]
    feed_df = make_dataframe(spark, "keyed_sales", rows)
    assert load_keyed_sales(warehouse, feed_df) == 1
    assert collect_sorted_tuples(store.read(REJECTED_KEYED_SALES), "reason") == [
        ("tickets",),
        ("unknown_room",),
    ]
    assert load_keyed_sales(warehouse, feed_df) == 0
    (existing_id, _), (new_id, price) = collect_sorted_tuples(
        warehouse.table(FACTS), "sale_id", "price"
    )
    assert existing_id == 40 and new_id > 40 and price == 11


def test_films_match_on_unicode_decomposed_titles_in_any_script(spark, store):
    titles = ["\uf900", "\ufb2a", "\u05e9\u05c1"]
    feed_rows = delivery(
        "a.csv", *(make_sale(titulo_pelicula=title) for title in titles)
    )
    warehouse = Warehouse.reset(store)
    load_dimension(warehouse, FILM, make_dataframe(spark, "wide_sales", feed_rows))
    assert collect_sorted_tuples(warehouse.table("dim_film"), "title") == [
        ("\u05e9\u05c1",),
        ("\uf900",),
    ]


def test_sync_writes_audit_rows_only_for_its_own_deliveries(store, tmp_path):
    warehouse = Warehouse.adopt(
        store, write_star_schema(tmp_path / "star", [make_fact(1)])
    )
    unknown_theater_sale = make_sale(zona=None, nombre_teatro="Cine Nuevo")
    sync(
        warehouse,
        *delivery("a.csv", unknown_theater_sale, make_sale(zona=None)),
        in_order=True,
    )
    sync(warehouse, *delivery("b.csv", make_sale()), in_order=True)
    assert collect_sorted_tuples(store.read(DELIVERY_AUDIT), "source_file") == [
        ("a.csv",),
        ("b.csv",),
    ]
