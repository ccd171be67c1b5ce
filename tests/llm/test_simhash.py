"""Tests for SimHash fingerprints and near-duplicate clustering against an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from loanlake.llm import queries, simhash
from loanlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    find_near_duplicate_edges,
)
from tests.llm.texts import LONG_TEXT, EDGE_CASE_DOCUMENTS, documents, read_table_rows
from tests.local_spark import get_physical_plan
from tests.rows import values


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\r\x0b\x0c\x1c\x85\xa0", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) == reference_simhash(text)


def test_shingles_span_slice_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_BYTES", 3)
    for text in ("abcd efgh", LONG_TEXT[:500]):
        assert fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize(("radius", "tile_rows"), [(2, 1024), (2, 3), (3, 16), (0, 16)])
def test_tile_pruning_preserves_connected_components(spark, radius, tile_rows):
    rng = random.Random(radius)
    unsigned = {0, 2**64 - 1, 2**63}
    for steps in [200, *range(12), *[0] * 200]:
        value = rng.getrandbits(64)
        for _ in range(steps + 1):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4]))
            )
            unsigned.add(value)
    unsigned |= {1 << i | 1 << j for i, j in combinations(range(10), 2)}
    fingerprints = np.array(sorted(unsigned), np.uint64).view(np.int64).tolist()
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]

    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), radius, tile_rows
    )
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(edges_df))
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(fingerprints, expected_edges)


def test_clusters_edge_case_rows_and_near_duplicates(spark):
    docs = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (9, LONG_TEXT.upper() + " and more")]
    )
    assert values(find_near_duplicates(docs), "doc_id", "component_id") == [
        *((None, None), (-6, -6), (1, 1), (2, 1), (3, 1)),
        *((4, 4), (4, 4), (5, 4), (9, -6)),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and values(
        deduplicated_df, "doc_id"
    ) == [None, -6, 1, 4]
    assert find_near_duplicates(documents(spark)).isEmpty()


def test_sample_document_clusters_match_all_pairs_reference(spark, sample_data):
    fingerprints = {
        r["doc_id"]: reference_simhash(r["text"])
        for r in read_table_rows(sample_data, "documents")
    }
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(fingerprints, expected_edges)
    assert sorted(queries.near_copies(spark, sample_data).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
