"""Tests for benchmark decontamination, using injected leaks and a brute-force reference search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlake.llm import queries
from loanlake.llm.decontamination import (
    LeakThresholds,
    QueryBlock,
    compute_lcs_length,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from loanlake.llm.latent_space import (
    LatentSpaceConfig,
    fit_latent_space,
    count_passage_frequencies,
    randomised_svd,
)
from loanlake.llm.words import Words
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_table_rows,
    table,
)
from tests.rows import values

BENCHMARK_ITEMS = [
    (item_id, prose(f"item {item_id}", 14 + item_id % 60)) for item_id in range(150)
]
# Synthetic identifiers: 18,000 distinct values in long items, plus more in short items.
CODES = [
    (item_id, " ".join(f"code{item_id}x{i}" for i in range(length)))
    for item_id, length in enumerate([*range(4, 34), *[30] * 600], start=1000)
]


def replace_random_words(text: str, probability: float) -> str:
    rng = random.Random(text)
    return " ".join(
        prose(rng.random(), 1) if rng.random() < probability else w
        for w in text.split()
    )


def wrap_in_filler(text: str, seed: int) -> str:
    return f"{prose(seed, seed % 70)} {text} {prose(-seed, seed % 31)}"


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=40), st.lists(st.integers(0, 4), max_size=60)
)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, words):
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [0]
        for i, word in enumerate(words):
            row.append(
                prev_row[i] + 1
                if word == pattern_word
                else max(prev_row[i + 1], row[-1])
            )
    position_masks = {
        w: sum(1 << i for i, other in enumerate(pattern) if other == w) for w in pattern
    }
    assert compute_lcs_length(position_masks, len(pattern), words) == row[-1]


def test_tokenization_ignores_case_and_punctuation_across_scripts():
    texts = [
        "Ünïon—“of” 12 ЖИ!",
        "",
        "ünïon of, 12\nжи",
        "中文a",
        "abcdefghi1 abcdefghi2",
    ]
    words = Words.of(pa.array(texts))
    assert [len(set(words[i].tolist())) for i in range(5)] == [4, 0, 4, 3, 2]
    assert words[0].tolist() == words[2].tolist()


def test_long_word_hash_depends_on_every_byte():
    texts = ["a" * i + "b" + "a" * (199 - i) for i in range(200)]
    hashes = Words.of(pa.array(texts * 2)).hashes.tolist()
    assert len(set(hashes)) == 200 and hashes[:200] == hashes[200:]


def test_counts_each_word_once_per_passage_across_partitions(spark):
    docs = (
        documents(spark, enumerate(["a " * 65, "a b", ""]))
        .select("text")
        .repartition(3)
    )
    counts, num_passages = count_passage_frequencies(docs)
    assert (sorted(counts[counts > 0]), num_passages) == ([1, 4], 4)


def test_distributed_svd_matches_dense_svd(spark):
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 40)) + rng.normal(
        0, 0.01, (300, 40)
    )
    rows = [(list(range(40)), row.tolist()) for row in dense]
    matrix = spark.createDataFrame(rows, "terms array<int>, values array<float>")
    actual_values, actual_vectors = randomised_svd(
        matrix, 40, LatentSpaceConfig(rank=4)
    )
    _, expected_values, expected_vectors = np.linalg.svd(dense)
    assert actual_values == pytest.approx(expected_values[:4], rel=1e-4)
    assert np.abs(expected_vectors[:4] @ actual_vectors) == pytest.approx(
        np.eye(4), abs=1e-3
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    # Each synthetic text repeats a passage that shares no words with any other text.
    passage_counts = np.arange(3000, 1000, -50)
    texts = [
        f"a{i} b{i} a{i} a{i} " * 8 * count
        for i, count in enumerate(passage_counts.tolist())
    ]
    space = fit_latent_space(
        documents(spark, enumerate(texts)), table(spark, "benchmark", [])
    )
    assert space.singular_values == pytest.approx(
        np.sqrt(passage_counts / passage_counts.sum()), rel=1e-3
    )
    assert space.term_vectors[1:].any(axis=1).all()


def test_retrieval_has_high_recall_against_brute_force(spark):
    contaminated = [
        (item_id, wrap_in_filler(replace_random_words(text, 0.25), item_id))
        for item_id, text in BENCHMARK_ITEMS
    ]
    clean = [(doc_id, prose(doc_id, 100)) for doc_id in range(1000, 1200)]
    docs = documents(spark, contaminated + clean)
    benchmark = table(spark, "benchmark", BENCHMARK_ITEMS)
    actual, expected = (
        set(values(find_leaks(docs, benchmark, rules=thresholds), "doc_id", "item_id"))
        for thresholds in (LeakThresholds(), LeakThresholds(cosine_share=-1e9))
    )
    assert all(doc_id == item_id for doc_id, item_id in expected)
    assert len(expected) >= 0.9 * len(BENCHMARK_ITEMS)
    assert actual <= expected and len(actual) >= 0.98 * len(expected)


def test_prefilter_keeps_all_leaks_with_few_false_positives(spark):
    items = BENCHMARK_ITEMS[:60:4] + CODES[:3]
    thresholds = LeakThresholds()
    texts = [
        wrap_in_filler(replace_random_words(text, 0.4), item_id)
        for item_id, text in items
    ]
    benchmark = table(spark, "benchmark", items).selectExpr("*", "'' AS answer")
    block = QueryBlock.of(
        benchmark.toArrow(), fit_latent_space(benchmark, benchmark), thresholds
    )
    words = Words.of(pa.array(texts))
    pairs = [
        (text_idx, start, query_idx, 0.0)
        for text_idx in range(len(texts))
        for start in range(len(words[text_idx]))
        for query_idx in range(len(block.passages))
    ]
    leaks = {
        p for p in pairs if block.passages[p[2]].verify(words[p[0]], p[1], thresholds)
    }
    candidates = set(block.screen.passing(words, iter(pairs)))
    assert leaks and leaks <= candidates and len(candidates - leaks) < len(pairs) / 10


def test_all_terms_in_large_benchmark_have_nonzero_vectors(spark):
    corpus = documents(spark, enumerate(map(prose, range(50))))
    space = fit_latent_space(corpus, table(spark, "benchmark", CODES))
    terms = space.vocabulary.terms(Words.of(pa.array([text for _, text in CODES])))
    assert np.count_nonzero(space.term_vectors[terms].any(axis=1)) == len(terms)
    assert len(set(terms.tolist())) > LatentSpaceConfig().max_terms


def test_detects_rare_word_items_in_large_benchmark(spark):
    contaminated = [
        (item_id, wrap_in_filler(text, item_id)) for item_id, text in CODES[:40]
    ]
    docs = documents(spark, [*contaminated, (1, LONG_TEXT)])
    leaks = find_leaks(docs, table(spark, "benchmark", BENCHMARK_ITEMS + CODES))
    actual = values(leaks, "doc_id", "item_id", "lcs_share")
    assert len(actual) == len(contaminated)
    assert actual == [(item_id, item_id, 1) for item_id, _ in contaminated]


def test_detects_verbatim_copy_regardless_of_cosine_similarity(spark):
    items = BENCHMARK_ITEMS[:60] + CODES[:10]
    contaminated = [
        (item_id, wrap_in_filler(text, item_id) if item_id % 2 else text)
        for item_id, text in items
    ]
    item_words = CODES[0][1].split()
    docs = documents(
        spark,
        [(-1, " ".join(item_words[:2])), (-2, " ".join(item_words[2:])), *contaminated],
    )
    leaks = find_leaks(
        docs, table(spark, "benchmark", items), rules=LeakThresholds(cosine_share=1e9)
    )
    assert values(leaks, "doc_id", "item_id", "lcs_share") == [
        (n, n, 1) for n, _ in items
    ]


@pytest.mark.parametrize("length", [60, 64, 131])
def test_detects_twenty_consecutive_words_at_any_item_offset(spark, length):
    item_words = prose("quoted", length).split()
    spans = [(start, size) for size in (20, 25) for start in range(length - size + 1)]
    excerpts = [
        wrap_in_filler(" ".join(item_words[start : start + size]), start + size)
        for start, size in spans
    ]
    too_short = [
        " ".join(item_words[start : start + 19]) for start in range(length - 19)
    ]
    docs = documents(
        spark, enumerate([*excerpts, *too_short, *map(prose, range(1000, 1100))])
    )
    leaks = find_leaks(
        docs, table(spark, "benchmark", [*BENCHMARK_ITEMS, (-1, " ".join(item_words))])
    )
    actual = values(leaks, "doc_id", "item_id")
    assert len(actual) == len(excerpts)
    assert actual == [(doc_id, -1) for doc_id in range(len(excerpts))]


def test_flags_loose_paraphrase_only_when_answer_matches(spark):
    question = prose("question", 24).split()
    paraphrase = " ".join(
        word if i % 2 else f"other{i}" for i, word in enumerate(question)
    )
    benchmark = table(spark, "benchmark", [(7, " ".join(question))]).selectExpr(
        "*", "'42' AS key"
    )
    texts = [
        wrap_in_filler(f"{paraphrase} Answer: 42.", 5),
        wrap_in_filler(f"{paraphrase} Answer: 41.", 5),
        wrap_in_filler("42", 6),
    ]
    corpus = documents(spark, enumerate([*texts, *map(prose, range(1000, 1500))]))
    leaks = find_leaks(corpus, benchmark, "key")
    assert values(leaks, "doc_id", "item_id", "answer_found") == [(0, 7, True)]


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    suffix = " ".join(LONG_TEXT.split()[-20:]).upper()
    items = [(1, suffix), *[(2, prose("repeated", 30))] * 2, (3, None), (4, "?")]
    benchmark = table(spark, "benchmark", [*items, (None, prose("no id", 20))])
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    leaks = find_leaks(docs, benchmark, block_bytes=300)
    assert values(
        flag_contaminated(docs, leaks), "doc_id", "contaminated", "item_ids"
    ) == [
        (None, True, []),
        (-6, True, [1]),
        *((doc_id, False, []) for doc_id in (1, 2, 3)),
        *((doc_id, True, [2]) for doc_id in (4, 4, 5)),
    ]
    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns and values(clean_docs, "doc_id") == [
        1,
        2,
        3,
    ]


def test_duplicate_items_and_ids_do_not_exceed_block_size(spark, monkeypatch):
    block_sizes, make_block = [], QueryBlock.of

    def make_block_spy(items, space, thresholds):
        block_sizes.append(len(items))
        return make_block(items, space, thresholds)

    monkeypatch.setattr(QueryBlock, "of", make_block_spy)
    texts = [text for _, text in BENCHMARK_ITEMS[:60]]
    benchmark = table(
        spark, "benchmark", [(7, text) for text in texts + texts[:1] * 500]
    )
    docs = documents(spark, [(1, " ".join(texts)), (2, prose("clean"))])
    leaks = find_leaks(docs, benchmark, block_bytes=len("".join(texts)) // 2)
    assert sum(block_sizes) == 60 and max(block_sizes) <= 30
    assert values(leaks, "doc_id", "item_id", "lcs_share") == [(1, 7, 1)]


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], BENCHMARK_ITEMS[:2]),
        (EDGE_CASE_DOCUMENTS[:6], []),
        ([], []),
        (EDGE_CASE_DOCUMENTS[:2], [(1,)]),
    ],
)
def test_empty_corpus_or_benchmark_produces_no_leaks(spark, rows, items):
    docs = documents(spark, rows)
    flags = flag_contaminated(docs, find_leaks(docs, table(spark, "benchmark", items)))
    assert values(flags, "contaminated") == [False] * len(rows)


def test_sample_contamination_flags_match_substring_search(spark, sample_data):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = {
        row["item_id"]: normalize_text(row)
        for row in read_table_rows(sample_data, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_rows(sample_data, "documents")
    }
    expected = [
        (d, [i for i in sorted(items) if items[i] in texts[d]]) for d in sorted(texts)
    ]
    assert any(item_ids for _, item_ids in expected)
    flags = queries.contaminated_documents(spark, sample_data)
    assert values(flags, "doc_id", "item_ids") == expected
