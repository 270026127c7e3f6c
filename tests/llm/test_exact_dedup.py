import os
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from starlift.llm import jobs
from starlift.llm.exact_dedup import (
    DedupStream,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_same_rows, run_sql, collect_sorted_tuples


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield {
                "doc_id": doc_id,
                "keep_id": ids[0],
                "group_size": len(ids),
                "kept": not rank,
            }


def test_edge_case_duplicate_groups_match_reference(spark):
    variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b\n",
        "a b ",
        "A b",
        "a b",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(variants, 20),
        *((doc_id, "hot") for doc_id in range(100, 400)),
    ]
    groups = find_exact_duplicate_groups(documents(spark, rows, clashing=True))
    assert_same_rows(groups, expected_duplicate_groups(rows))


def test_job_matches_reference_sql(spark, small_data):
    expected = run_sql(jobs.EXACT_DUPLICATES_SQL, small_data)
    assert_same_rows(jobs.find_exact_duplicates(spark, small_data), expected)


def test_stream_restores_state_on_restart_and_resolves_hash_collisions(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "state")
    batches = [
        [(5, "one"), (6, "one"), (7, "three"), (12, "four")],
        [(1, "two"), (2, "three"), (8, "one"), (9, "two"), (13, "four")],
    ]
    ingested_rows = []
    for batch in batches:
        documents(spark, batch).write.mode("append").parquet(input_dir)
        ingested_rows += batch
        stream = DedupStream(
            spark, input_dir, state_dir, digest=length, bytes_per_batch=1
        )
        assert_same_rows(stream.catch_up(), expected_duplicate_groups(ingested_rows))
    state = collect_sorted_tuples(stream.state(), "digest", "keeper.doc_id", "copies")
    assert state == [(3, 1, 5), (4, 12, 2), (5, 2, 2)]
    assert list((tmp_path / "state").rglob("*.sst"))


def test_catch_up_ingests_backdated_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    stream = DedupStream(spark, str(input_dir), str(tmp_path / "state"))
    rows = [(1, "same"), (2, "same"), (3, "other")]
    documents(spark, rows[:1]).write.parquet(str(input_dir))
    stream.catch_up()
    processed_files = set(input_dir.glob("*.parquet"))
    documents(spark, rows[1:]).write.mode("append").parquet(str(input_dir))
    for file in set(input_dir.glob("*.parquet")) - processed_files:
        os.utime(file, (1, 1))
    assert_same_rows(stream.catch_up(), expected_duplicate_groups(rows))


def test_digest_match_raises_when_original_is_missing(spark, tmp_path):
    stream = DedupStream(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))
    documents(spark, [(1, "same")]).write.parquet(str(tmp_path / "inbox"))
    stream.catch_up()
    documents(spark, [(2, "same")]).write.mode("overwrite").parquet(
        str(tmp_path / "inbox")
    )
    with pytest.raises(Exception, match="changed or removed"):
        stream.catch_up()


def test_catch_up_skips_processed_files_without_digest_match(spark, tmp_path):
    input_dir = tmp_path / "in box"
    stream = DedupStream(spark, str(input_dir), str(tmp_path / "state"))
    documents(spark, [(1, "unrelated")]).coalesce(1).write.parquet(str(input_dir))
    (unrelated_file,) = input_dir.glob("*.parquet")
    documents(spark, [(2, "same")]).coalesce(1).write.mode("append").parquet(
        str(input_dir)
    )
    stream.catch_up()
    unrelated_file.write_bytes(b"deliberately corrupted, so that opening it fails")
    documents(spark, [(3, "same")]).coalesce(1).write.mode("append").parquet(
        str(input_dir)
    )
    assert collect_sorted_tuples(stream.catch_up(), "doc_id", "keep_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
