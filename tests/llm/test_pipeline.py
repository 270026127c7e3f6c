import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from starlift import workspace
from starlift.llm import jobs
from starlift.llm.packing import assemble_sequences
from starlift.workspace import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_corrupted_text,
    make_prose,
)
from tests.support.compare import collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, tmp_path, no_broadcast):
    clean_rows = [
        (seed, make_prose(seed, 400), "big" if seed < 150 else "small")
        for seed in range(100, 160)
    ]
    dirty_rows = [
        *((200 + seed, make_corrupted_text(seed), "big") for seed in range(12)),
        (300, clean_rows[0][1].replace(" ", "  "), "small"),
        (301, clean_rows[1][1].replace("ta", "Ta"), "small"),
    ]
    docs_df = documents(spark, clean_rows + dirty_rows + EDGE_CASE_ROWS, clashing=True)
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns and set(docs_df.first()[3:]) == set(
            CONFLICTING_COLUMNS
        )
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        per_doc_df = (
            docs_df.where("piece = 0") if "piece" in docs_df.columns else docs_df
        )
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_tuples(per_doc_df, "doc_id")
        )

    filtered, exact_deduped, near_deduped, mixed, packed = ids_by_stage.values()
    assert set(range(100, 160)) <= set(near_deduped)
    assert not set(filtered) & {1, 2, 3, *range(200, 212)}
    assert filtered - exact_deduped == {300: 1, 4: 1}
    assert exact_deduped - near_deduped == {301: 1}
    assert (
        set(mixed) <= set(near_deduped)
        and sum(mixed[doc_id] for doc_id in range(150, 160)) > 10
    )
    assert packed == mixed


def test_packed_sequences_match_manifest_checksums(spark, tmp_path):
    docs_df = documents(
        spark, [(1, make_prose(1, 5000)), (2, make_prose(2)), (3, None)]
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    manifest = jobs.build_packing_manifest(docs_df).collect()
    bytes_per_token, remainder = divmod(
        sum(map(len, sequences.values())), sum(row.length for row in manifest)
    )
    assert bytes_per_token and not remainder
    for row in manifest:
        ids = sequences[row.sequence_id][
            bytes_per_token * row.offset : bytes_per_token * (row.offset + row.length)
        ]
        assert zlib.crc32(ids) == row.ids_crc32


def get_coalesced_operators(node, is_coalesced=False):
    """Return the names of plan operators that a coalesce runs over multiple partitions in one task."""
    name, children = node.nodeName(), node.children()
    is_coalesced = name == "Coalesce" or is_coalesced and "Exchange" not in name
    child_operators = (
        get_coalesced_operators(children.apply(i), is_coalesced)
        for i in range(children.size())
    )
    return set([name] if is_coalesced else []).union(*child_operators)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies]
)
def test_deduplication_does_not_coalesce_shuffled_hash_joins(
    spark, tmp_path, no_broadcast, monkeypatch, stage
):
    operators = set()
    original_write = workspace.written

    def spy_write(df, path):
        plan = df._jdf.queryExecution().executedPlan()
        operators.update(
            get_coalesced_operators(
                plan.initialPlan() if "Adaptive" in plan.nodeName() else plan
            )
        )
        return original_write(df, path)

    monkeypatch.setattr(workspace, "written", spy_write)
    docs_df = documents(
        spark, [(doc_id, make_prose(doc_id % 3)) for doc_id in range(9)]
    )
    assert collect_sorted_tuples(stage(spark, docs_df, str(tmp_path)), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert operators and "ShuffledHashJoin" not in operators


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("job", [jobs.secret_spans, jobs.rule_verdicts])
def test_scans_avoid_shuffles_and_python_udfs(spark, small_data, job, capsys):
    job(spark, small_data).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
