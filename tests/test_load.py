"""End-to-end tests for drop folder loads, using synthetic input files."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from starlift.cli import main
from starlift.landing import load as load_module
from starlift.landing.cleaning import CleaningOptions, FileCleaner, null_counts
from starlift.landing.load import LOAD_AUDIT, RUN_AUDIT, Load, LoadStopped, run_load
from starlift.landing.staging import STAGED_ROWS, FileStaging
from starlift.schemas import FACTS
from starlift.sources.drop_folder import DropFolder
from starlift.sources.intake import Intake, read_blocks
from starlift.sources.store import TableStore
from starlift.warehouse.tables import Warehouse
from starlift.workspace import Scratch, load_time
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.files import csv_bytes, json_bytes, xlsx_bytes
from tests.support.rows import FIXED_TIMESTAMP, make_sale


@pytest.fixture
def drop(tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    return folder


def list_file_names(folder):
    return sorted(path.name for path in folder.glob("*.*"))


def get_cleaned_records(spark, drop, content, **options):
    (drop / "caja.v2.csv").write_text(content)
    folder = DropFolder(spark, drop)
    with Scratch(spark) as scratch:
        intake = Intake(scratch.keep(read_blocks(folder, folder.manifest())))
        cleaner = FileCleaner(intake, CleaningOptions(**options))
        layouts = scratch.keep(cleaner.layouts())
        records = collect_rows(
            cleaner.records(layouts, load_time(FIXED_TIMESTAMP)).orderBy("row_no")
        )
        return records, collect_sorted_tuples(
            null_counts(layouts), "column_name", "null_count", "null_pct"
        )


def test_cleaning_applies_warehouse_rules_adds_lineage_and_reports_nulls(spark, drop):
    content = "Fecha,Tipo,Ingreso Total\n3/4/2024, vip ,1\nnunca,4D,2\n"
    (first, second), null_counts = get_cleaned_records(spark, drop, content)
    assert dict(first["cells"]) == {
        "fecha": "3/4/2024",
        "tipo": "VIP",
        "id_fecha": "20240403",
    }
    assert dict(second["cells"]) == {"fecha": "nunca", "tipo": None, "id_fecha": None}
    assert (first["etl_archivo_fuente"], first["etl_fecha_carga"]) == (
        "caja.v2",
        FIXED_TIMESTAMP,
    )
    assert null_counts == [("id_fecha", 1, 50), ("tipo", 1, 50)]


def test_empty_and_duplicate_rows_are_dropped_before_cleaning_and_casting(spark, drop):
    content = "a,b\n1.0,x\n1.0,x\n1.0,x \n,\n,\n"
    options = {"drop_empty_rows": True, "drop_repeated_rows": True}
    records, _ = get_cleaned_records(spark, drop, content, **options)
    cells = [("a", "1"), ("b", "x")]
    assert [(row["row_no"], row["cells"]) for row in records] == [
        (2, cells),
        (4, cells),
    ]


def test_header_normalization_and_deduplication_can_be_disabled(spark, drop):
    options = {"normalize_headers": False, "drop_repeated_columns": False}
    (record,), _ = get_cleaned_records(spark, drop, "Año,AÑO,Año\nx,y,z\n", **options)
    assert record["cells"] == [("Año", "x"), ("AÑO", "y"), ("Año__2", "z")]


def test_cli_create_load_and_report_end_to_end(spark, drop, store, tmp_path):
    (drop / "ventas.xlsx").write_bytes(
        xlsx_bytes([make_sale(), make_sale(), make_sale(boletos_vendidos="0")])
    )
    (drop / "broken.json").write_text("{")
    assert main(["create", store.root]) == 0
    assert (
        main(
            ["load", store.root, str(drop), "--drop-repeated-rows", "--no-report-nulls"]
        )
        == 2
    )
    assert list_file_names(drop) == ["broken.json"] and list_file_names(
        drop / "procesados"
    ) == ["ventas.xlsx"]
    assert collect_sorted_tuples(
        Warehouse(store).quarantine(), "line_no", "reason"
    ) == [(4, "tickets")]
    assert not store.writes("null_counts")
    assert main(["create", store.root]) == 1
    assert main(["report", store.root, str(tmp_path / "report")]) == 0
    cards = TableStore(spark, tmp_path / "report").read("summary_cards")
    assert collect_sorted_tuples(cards) == [(1, 50, 500, 50, "El faro", "Bogotá")]


def test_unreachable_warehouse_fails_run_without_archiving_files(spark, drop, tmp_path):
    (drop / "ventas.csv").write_bytes(csv_bytes([make_sale()]))
    assert run_load(spark, str(drop), str(tmp_path / "nowhere")) == 1
    assert list_file_names(drop) == ["ventas.csv"]


def test_load_resumes_after_stopping_before_sync_and_before_archive(spark, drop, store):
    (drop / "ventas.csv").write_bytes(csv_bytes([make_sale(), make_sale()]))
    (drop / "empty.csv").touch()
    Warehouse.reset(store)

    def restart_load(should_stop=lambda: False):
        warehouse = Warehouse(TableStore(spark, store.root))
        return Load(DropFolder(spark, drop), warehouse, should_stop=should_stop).run()

    for stop_after_table, expected_fact_count in [(STAGED_ROWS, 0), (FACTS, 2)]:
        with pytest.raises(LoadStopped):
            restart_load(lambda table=stop_after_table: store.has_rows(table))
        assert store.read(FACTS).count() == expected_fact_count
        assert list_file_names(drop) == ["empty.csv", "ventas.csv"]

    summary = restart_load()
    assert (summary.files_loaded, summary.files_failed, summary.rows_staged) == (
        1,
        1,
        2,
    )
    assert (store.read(STAGED_ROWS).count(), store.read(FACTS).count()) == (2, 2)
    assert collect_sorted_tuples(
        store.read(LOAD_AUDIT).filter("synced"), "facts_added"
    ) == [(2,)]
    assert collect_sorted_tuples(store.read(RUN_AUDIT), "run_no", "exit_status") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert list_file_names(drop) == ["empty.csv"]


def test_staging_appends_by_column_name_across_watcher_runs(spark, drop, store):
    Warehouse.reset(store)
    versions = [
        "fecha,total\n1/2/2024,5\n",
        "nota,total,fecha\nx,1,2024-02-01\ny,2.5,2/2/2024",
    ]
    for content in versions:
        (drop / "caja.csv").write_text(content)
        assert main(["watch", store.root, str(drop), "--once"]) == 0
    staged = FileStaging(store).table("stg_caja")
    assert staged.dtypes[:4] == [
        ("fecha", "timestamp_ntz"),
        ("total", "double"),
        ("id_fecha", "bigint"),
        ("nota", "string"),
    ]
    assert collect_sorted_tuples(
        staged, "fecha", "total", "nota", "etl_archivo_fuente"
    ) == [
        (datetime(2024, 2, 1), 5.0, None, "caja"),
        (datetime(2024, 2, 2), 2.5, "y", "caja"),
    ]


def test_lookups_match_only_dimension_members_from_earlier_files(spark, drop, store):
    natural_keys = {
        "titulo": "El faro",
        "nombre_teatro": "Cine Sol",
        "numero_sala": 1,
        "tipo": "2d",
    }
    for name in ("a_fact_ventas_boletos.json", "c_fact_ventas_boletos.json"):
        (drop / name).write_bytes(json_bytes([natural_keys | {"fecha": "2/3/2020"}]))
    (drop / "b.csv").write_bytes(csv_bytes([make_sale()]))
    Load(DropFolder(spark, drop), Warehouse.reset(store)).run()
    id_columns = ["id_pelicula", "id_teatro", "id_sala", "id_tipo_sala"]
    before, after = (
        FileStaging(store).table(f"stg_{x}_fact_ventas_boletos") for x in "ac"
    )
    assert collect_sorted_tuples(before, *id_columns) == [(None, None, None, None)]
    expected_ids = collect_sorted_tuples(
        store.read(FACTS), "film_id", "theater_id", "room_id", "room_type_id"
    )
    assert collect_sorted_tuples(after, *id_columns) == expected_ids


def test_commit_sequence_is_independent_of_interleaved_file_count(spark, tmp_path):
    natural_keys = {
        "nombre_teatro": "Cine Sol",
        "numero_sala": 1,
        "tipo": "2d",
        "fecha": "2/3/2020",
    }
    commit_sequences = []
    for num_pairs in (1, 100):
        drop = tmp_path / f"drop {num_pairs}"
        drop.mkdir()
        for i in range(num_pairs):
            (drop / f"{i:03} a.csv").write_bytes(
                csv_bytes([make_sale(titulo_pelicula=i)])
            )
            lookup_rows = [natural_keys | {"titulo": title} for title in (i, i + 1)]
            (drop / f"{i:03} fact_ventas_boletos.csv").write_bytes(
                csv_bytes(lookup_rows)
            )
        store = TableStore(spark, tmp_path / f"store {num_pairs}")
        Load(DropFolder(spark, drop), Warehouse.reset(store)).run()
        lookup_results = store.read(STAGED_ROWS).filter("NOT synced")
        match_flags = lookup_results.selectExpr(
            "row_no", "cells['id_pelicula'] IS NOT NULL"
        )
        assert (
            collect_sorted_tuples(match_flags)
            == [(2, True)] * num_pairs + [(3, False)] * num_pairs
        )
        commits = store.commits().values()
        commit_sequences.append(
            [sorted(write.table for write in writes) for writes in commits]
        )
    assert commit_sequences[0] == commit_sequences[1]


def test_step_error_fails_only_affected_file_and_next_run_recovers(
    spark, drop, store, monkeypatch
):
    def inject_failure(step, file_name, get_files):
        def wrapper(*args, **kwargs):
            files = get_files(*args, **kwargs)
            if not files.filter(col(files.columns[0]) == file_name).isEmpty():
                raise ConnectionError(file_name)
            return step(*args, **kwargs)

        return wrapper

    for tickets, name in enumerate("abcd", start=1):
        (drop / f"{name}.csv").write_bytes(
            csv_bytes([make_sale(boletos_vendidos=tickets)])
        )
    load = Load(DropFolder(spark, drop), Warehouse.reset(store))
    with monkeypatch.context() as patch:
        for target, step, name, get_files in [
            (load_module, "read_blocks", "a.csv", lambda _, files, **__: files),
            (FileStaging, "append", "b.csv", lambda *args: args[3]),
            (
                load_module,
                "sync_feed",
                "c.csv",
                lambda *_, deliveries, **__: deliveries,
            ),
        ]:
            patch.setattr(
                target, step, inject_failure(getattr(target, step), name, get_files)
            )
        assert load.run().exit_status == 2
    assert collect_sorted_tuples(
        load.audit(), "file_path", "outcome", "problem", "rows_staged"
    ) == [
        ("a.csv", "read_failed", "ConnectionError: a.csv", 0),
        ("b.csv", "staging_failed", "ConnectionError: b.csv", 0),
        ("c.csv", "sync_failed", "ConnectionError: c.csv", 1),
        ("d.csv", "loaded", None, 1),
    ]
    assert list_file_names(drop) == ["a.csv", "b.csv", "c.csv"]

    summary = load.run()
    assert (summary.files_loaded, summary.rows_staged, summary.exit_status) == (3, 2, 0)
    assert store.read(STAGED_ROWS).count() == 4
    assert collect_sorted_tuples(store.read(FACTS), "tickets") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_stage_only_load_with_prefix_can_be_synced_separately(spark, drop, store):
    (drop / "ventas.csv").write_bytes(csv_bytes([make_sale(), make_sale()]))
    (drop / "caja.csv").write_text("total\n5\n")
    Warehouse.reset(store)
    assert (
        main(["load", store.root, str(drop), "--stage-only", "--prefix", "raw_"]) == 0
    )
    assert FileStaging(store).table("raw_ventas").count() == 2 and not store.has_rows(
        FACTS
    )
    assert [main(["sync", store.root, "--prefix", "raw_"]) for _ in range(2)] == [0, 0]
    assert (
        collect_sorted_tuples(store.read(FACTS), "source_file")
        == [("raw_ventas/ventas.csv",)] * 2
    )
