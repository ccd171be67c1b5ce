"""Tests for exact deduplication with an extendible hash index, against a brute-force reference."""

import re
from collections import Counter
from hashlib import sha256

import pytest

from loanlake.llm import queries
from loanlake.llm.exact_dedup import (
    HashIndex,
    build_hash_index,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from loanlake.llm.queries_sql import EXACT_COPIES
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_DOCUMENTS, assert_matches_corpus_sql, documents
from tests.local_spark import get_physical_plan, watching_plans
from tests.rows import values

NEARLY_EQUAL = ["é", "é", "É", "é ", "é\0"]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        matching_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        digest = sha256((text or "").encode()).hexdigest()
        results.append((doc_id, keep_id, len(matching_ids), doc_id == keep_id, digest))
    return results


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_DOCUMENTS, *enumerate(NEARLY_EQUAL, 10)], []],
    ids=["odd", "empty"],
)
def test_groups_edge_case_rows_by_exact_bytes(spark, rows):
    actual = find_exact_duplicates(documents(spark, rows)).drop("text_hash")
    assert_same_rows(actual.collect(), brute_force_dedup(rows))


def test_resolves_hash_collisions_by_chaining(spark, folder):
    rows = [(doc_id, f"text {doc_id % 90}") for doc_id in range(300)]
    index = build_hash_index(documents(spark, rows), folder, bucket_keys=1, key_bits=2)
    assert max(values(index.entries(), "link")) > 5
    assert_same_rows(
        index.groups().drop("text_hash").collect(), brute_force_dedup(rows)
    )


def test_directory_doubles_and_splits_only_overflowing_buckets(spark, folder):
    docs = spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text")
    build_hash_index(docs, folder, bucket_keys=16)
    slots = HashIndex(folder).directory().collect()
    global_depth = max(slot.local_depth for slot in slots)
    assert sorted(slot.slot for slot in slots) == list(range(2**global_depth))
    assert len({slot.local_depth for slot in slots}) > 1
    slots_per_bucket = Counter(slot.bucket for slot in slots)
    assert all(
        slots_per_bucket[slot.bucket] == 2 ** (global_depth - slot.local_depth)
        for slot in slots
    )
    entries_per_bucket = Counter(values(HashIndex(folder).entries(), "bucket"))
    assert all(entries_per_bucket[slot.bucket] == slot["keys"] <= 16 for slot in slots)


def test_skewed_key_is_split_across_bucket_pages(spark, folder):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'x', string(id)) AS text"
    )
    index = build_hash_index(docs, folder)
    assert max(Counter(values(index.entries(), "bucket", "page")).values()) < 600
    assert set(
        values(index.groups().where("doc_id % 2 = 0"), "keep_id", "group_size")
    ) == {(3998, 2000)}


def test_keeps_one_row_per_text_with_duplicate_ids(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, "a", "y"), (2, "a", "x"), (None, "c")] * 2
    )
    deduped_docs = drop_exact_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert get_physical_plan(deduped_docs).count("Exchange hashpartitioning(key_") == 2
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", get_physical_plan(deduped_docs)
    )
    actual = values(deduped_docs, "text", "doc_id", "lang")
    assert actual == [("a", 2, "x"), ("b", 1, None), ("c", None, None)]


def test_exact_copies_match_reference_sql_without_python_workers(spark, sample_data):
    plans = []
    with watching_plans(plans.append):
        actual = queries.exact_copies(spark, sample_data)
    plan_text = "".join([*plans, get_physical_plan(actual)])
    assert not [
        name
        for name in ("Python", "Arrow", "Pandas", "ExistingRDD")
        if name in plan_text
    ]
    assert_matches_corpus_sql(actual, EXACT_COPIES, sample_data)
