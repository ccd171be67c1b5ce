"""Tests for the conditional random field (against brute-force enumeration) and quality scoring."""

import zlib
from itertools import pairwise, product
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlake.llm import queries
from loanlake.llm.corpus import is_held_out, read_corpus_table
from loanlake.llm.crf import LinearChainCRF, Chains, fit_crf
from loanlake.llm.line_features import FEATURES, Lines
from loanlake.llm.quality import label_lines, fit_quality_model, score_documents
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_table_rows,
    table,
)
from tests.rows import values

RNG = np.random.default_rng(1)
OFFSETS = np.array([0, 3, 3, 4, 10, 12])
INPUTS = RNG.normal(size=(12, 3))
LABELS = RNG.integers(0, 2, 12)
PARAMETERS = RNG.normal(size=7)


def make_chain_field(parameters: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(parameters[:3], parameters[3:].reshape(2, 2))


def good(seed: object, lines: int = 4) -> str:
    return "\n".join(prose((seed, i), 15).capitalize() + "." for i in range(lines))


def junk(seed: object, lines: int = 4) -> str:
    """Generate deliberately low-quality text."""
    return "\n".join(
        prose((seed, i), 9).upper().replace(" ", " ### ") for i in range(lines)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, (good if i % 2 else junk)(i, 1 + i % 5)) for i in range(200)]
    labels = [
        *((i, i % 2) for i in range(200)),
        (0, 1),
        (1, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    docs = documents(spark, [*rows, (-1, None), (-2, "")])
    return fit_quality_model(docs, table(spark, "labels", [*labels, (-1, 1), (-2, 0)]))


def test_marginals_and_likelihood_match_brute_force_enumeration():
    crf = make_chain_field(PARAMETERS)
    marginals = []
    neg_log_likelihood = 0.0
    for start, end in pairwise(OFFSETS):
        potentials = {
            labels: np.exp(
                INPUTS[start:end] @ crf.weights @ labels
                + sum(crf.transitions[pair] for pair in pairwise(labels))
            )
            for labels in product([0, 1], repeat=end - start)
        }
        normalizer = sum(potentials.values())
        marginals.extend(
            np.average([*potentials], axis=0, weights=[*potentials.values()])
        )
        neg_log_likelihood -= np.log(potentials[tuple(LABELS[start:end])] / normalizer)
    assert crf.marginals(np.split(INPUTS, 2), Chains(OFFSETS)) == pytest.approx(
        marginals
    )
    assert crf.loss(INPUTS, Chains(OFFSETS), LABELS)[0] == pytest.approx(
        neg_log_likelihood
    )


def test_gradient_matches_finite_differences_and_fit_converges():
    def compute_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        return make_chain_field(parameters).loss(INPUTS, Chains(OFFSETS), LABELS)

    numerical_gradient = [
        (compute_loss(PARAMETERS + d)[0] - compute_loss(PARAMETERS - d)[0]) / 2e-6
        for d in np.eye(7) * 1e-6
    ]
    assert compute_loss(PARAMETERS)[1] == pytest.approx(numerical_gradient, abs=1e-6)
    crf = fit_crf(INPUTS, Chains(OFFSETS), LABELS, penalty=1, stiffness=1)
    fitted_parameters = np.append(crf.weights, crf.transitions)
    assert compute_loss(fitted_parameters)[1] + fitted_parameters == pytest.approx(
        0, abs=0.02
    )


def test_feature_extraction_skips_blank_lines():
    lines = Lines.of(pa.array([b"", b"\n Go go go, go.\r\n \n12 #", b" ", b"x"]))
    assert (lines.offsets.tolist(), lines.numbers.tolist()) == (
        [0, 0, 2, 2, 3],
        [1, 3, 0],
    )
    assert lines.lengths.tolist() == [13, 4, 1]
    first, second, _ = (dict(zip(FEATURES, row)) for row in lines.features)
    assert (first["starts_upper"], first["ends_with_stop"], first["short_words"]) == (
        1,
        1,
        1,
    )
    assert (second["symbol_share"], second["ends_with_stop"]) == (0.25**0.5, 0)
    features = dict(zip(FEATURES, Lines.of(pa.array([b"a a b a"])).features[0]))
    assert (features["stuttered_words"], features["repeated_words"]) == (0.25, 0.5)


def test_mixed_document_is_labelled_per_line_and_scored_by_weighted_mean(spark, model):
    docs = documents(spark, [(1, f"{good('new', 6)}\n\n{junk('new', 6)}")])
    lines = sorted(label_lines(docs, model).collect())
    assert [line.good for line in lines[:5] + lines[7:]] == [True] * 5 + [False] * 5
    assert [line.line_no for line in lines] == [*range(6), *range(7, 13)]
    expected = np.average(
        [line.p_good for line in lines], weights=[line.n_bytes for line in lines]
    )
    assert score_documents(docs, model).first().score == pytest.approx(expected)


def test_scores_edge_case_rows_independently(spark, model):
    scored_docs = score_documents(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (7, good("many", 20_000))]), model
    )
    scores = values(scored_docs, "doc_id", "score")
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]
    assert len({round(score, 9) for doc_id, score in scores if doc_id in (4, 5)}) == 1
    assert (
        len(scores) == 9
        and all(0 <= score <= 1 for _, score in scores)
        and scores[-1][1] > 0.9
    )
    assert score_documents(documents(spark), model).isEmpty()


def test_score_is_one_half_without_training_labels(spark):
    docs = documents(spark, [(1, good(1))])
    model = fit_quality_model(docs, table(spark, "labels", []))
    assert score_documents(docs, model).first().score == 0.5


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, folder, sample_data
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_data, "labels")
    }
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = read_corpus_table(spark, sample_data, "labels").withColumn(
        "quality", flipped_quality
    )
    labels.write.parquet(f"{folder.path}/labels.parquet")
    docs = read_corpus_table(spark, sample_data, "documents")
    docs.write.parquet(f"{folder.path}/documents.parquet")
    actual, baseline = (
        sorted(queries.document_quality(spark, data_dir).collect())
        for data_dir in (folder.path, sample_data)
    )
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in baseline]
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    held_out_rows = [
        row for row in actual if row.held_out and row.doc_id in true_labels
    ]
    assert (
        mean(row.predicted == true_labels[row.doc_id] for row in held_out_rows) > 0.97
    )
