"""Tests for the corpus pipeline stages, individually and end to end."""

from itertools import pairwise

import pytest

import corpus_pipeline
from loanlake.llm import decontamination
from loanlake.llm.__main__ import main
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, prose, table
from tests.rows import values

BENCHMARK_ITEM = prose("item", 30, "bb")
CLEAN_DOCS = [
    (i, prose(i, 150, lang), lang) for i, lang in enumerate(["aa", "bb"] * 30, 100)
]
INJECTED_DOCS = [
    (200, "404 - 500", "aa"),
    (99, CLEAN_DOCS[0][1], "aa"),
    (201, CLEAN_DOCS[1][1].replace(" ", "\n"), "bb"),
    (202, f"{prose('before')} {BENCHMARK_ITEM.title()}! {prose('after')}", "aa"),
]


@pytest.fixture
def data_dir(spark, folder):
    table(spark, "benchmark", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder.path}/benchmark.parquet"
    )
    table(spark, "documents", CLEAN_DOCS + INJECTED_DOCS).write.parquet(
        f"{folder.path}/documents.parquet"
    )
    return folder.path


def test_each_stage_drops_only_its_target_document(spark, data_dir, monkeypatch):
    stage_input_ids = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            stage_input_ids.append(set(values(docs, "doc_id")))
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, data_dir)
    assert [before - after for before, after in pairwise(stage_input_ids)] == [
        {row[0]} for row in INJECTED_DOCS
    ]
    assert values(packed, "doc_id") == [row[0] for row in CLEAN_DOCS]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, -6, 4, 4, 5]),
        ("exact_dedup", [None, -6, 2, 3, 5]),
        ("simhash_near_dedup", [None, -6, 1, 4]),
        ("benchmark_decontamination", [None, -6, 1, 2, 3, 4, 4, 5]),
        ("best_fit_packing", [None, -6, 1, 2, 3, 4, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, EDGE_CASE_DOCUMENTS + CLEAN_DOCS)
    result = stage(spark, docs, data_dir).filter("doc_id IS NULL OR doc_id < 100")
    if name == "best_fit_packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert values(result, "doc_id") == kept
    assert stage(spark, documents(spark), data_dir).isEmpty()


def test_language_id_is_trained_on_all_documents(spark, data_dir):
    # Each synthetic text consists of eight Chinese characters that appear in no other text.
    texts = [
        "".join(chr(0x4E00 + i + 2000 * pos) for pos in range(8)) for i in range(2000)
    ]
    docs = documents(
        spark, [(i, text, ("aa", "bb")[i % 2]) for i, text in enumerate(texts)]
    )
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs, data_dir).count() == 2000
    )


def test_decontamination_fits_latent_space_on_all_documents(
    spark, data_dir, monkeypatch
):
    fitted_spaces = []
    original_fit = decontamination.fit_latent_space

    def fit_spy(*args):
        fitted_spaces.append(original_fit(*args))
        return fitted_spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    # Each synthetic text is 2,000 passages of a single word that appears in no other text.
    docs = documents(spark, [(i, f"w{i} " * 64_000) for i in range(40)])
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, data_dir).count() == 40
    assert fitted_spaces[0].singular_values[:40] == pytest.approx(
        [40**-0.5] * 40, rel=1e-3
    )


def test_cli_runs_single_operator(spark, data_dir):
    main(["shuffled_shards", "--data", data_dir, "--output", f"{data_dir}/shards"])
    assert spark.read.parquet(f"{data_dir}/shards").count() == len(
        CLEAN_DOCS + INJECTED_DOCS
    )
