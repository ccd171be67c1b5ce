"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

The CRF uses the features of each line and of the previous and next lines. The forward-backward
algorithm gives each line's marginal probability of being good given the whole document. A
document's score is the mean of these probabilities, weighted by line length.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.corpus import to_utf8_bytes
from loanlake.llm.crf import LinearChainCRF, Chains, fit_crf
from loanlake.llm.line_features import FEATURES, Lines
from loanlake.llm.workers import make_arrow_udf, iter_text_slices
from loanlake.sources.scratch import materialize_to_parquet

_WEIGHT_L2_PENALTY = 1.0
# Lines inherit their document's label, so the label never changes within a training chain. This
# per-line penalty stops the CRF from learning that label changes are impossible.
_TRANSITION_PENALTY_PER_LINE = 1e-3
_LINE_BATCH_SIZE = 1 << 14
_LINE_FIELDS = {"line_no": "bigint", "n_bytes": "bigint", "p_good": "double"}


@dataclass(frozen=True)
class QualityModel:
    """A CRF over standardized line features, centred on ``means`` and scaled by ``spreads``."""

    field: LinearChainCRF
    means: np.ndarray
    spreads: np.ndarray


def _build_context_features(
    standardized: np.ndarray, chains: Chains, line_indices: np.ndarray
) -> np.ndarray:
    """Concatenate the features and bias term of each line and its neighbours (zeros if absent)."""
    current, previous, following = (
        np.column_stack(
            [standardized.take(indices, axis=0, mode="clip"), np.ones(len(indices))]
        )
        for indices in (line_indices, line_indices - 1, line_indices + 1)
    )
    previous[chains.is_first[line_indices]] = following[
        chains.is_last[line_indices]
    ] = 0
    return np.hstack([current, previous, following])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 32
) -> QualityModel:
    """Fit the CRF to ``labels``, which holds ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Training uses up to ``max_documents`` labelled documents, sampled by hash, and up to
    ``max_lines`` consecutive lines of each. Every line inherits its document's label. Labels other
    than 0 and 1 are ignored, and the lowest is used if a document has several. With no labels, the
    model predicts 0.5 for every line.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = materialize_to_parquet(
        valid_labels.groupBy("doc_id").agg(F.expr("bigint(min(quality)) AS quality"))
    )
    # Filter before the limit so that each task does not send a full sample to the final task.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    sampled_labels = (
        doc_labels.filter(bucket < max_documents)
        .orderBy(bucket, "doc_id")
        .limit(max_documents)
    )

    def sample_line_features(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        doc_features = []
        for row_slice in iter_text_slices(texts):
            lines = Lines.of(texts[row_slice])
            for (start, end), text_hash in zip(
                pairwise(lines.offsets), hashes[row_slice].to_pylist()
            ):
                start += text_hash % max(end - start - max_lines + 1, 1)
                doc_features.append(lines.features[start:end][:max_lines].ravel())
        return pa.array(doc_features, pa.list_(pa.float32()))

    features_udf = make_arrow_udf(
        docs.sparkSession, sample_line_features, "array<float>"
    )
    sample = (
        docs.select("doc_id", to_utf8_bytes().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "quality",
            features_udf("text", F.xxhash64("text")).alias("features"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    doc_features = sample["features"].combine_chunks()
    features = doc_features.flatten().to_numpy().reshape(-1, len(FEATURES))
    line_counts = doc_features.value_lengths().to_numpy() // len(FEATURES)
    chains = Chains(np.append(0, np.cumsum(line_counts)))
    means = features.sum(axis=0) / max(len(features), 1)
    scales = (
        np.sqrt(((features - means) ** 2).sum(axis=0) / max(len(features), 1)) + 0.05
    )
    inputs = _build_context_features(
        (features - means) / scales, chains, np.arange(len(features))
    )
    line_labels = np.repeat(sample["quality"].to_numpy(), line_counts)
    transition_penalty = _WEIGHT_L2_PENALTY + _TRANSITION_PENALTY_PER_LINE * len(
        features
    )
    return QualityModel(
        fit_crf(inputs, chains, line_labels, _WEIGHT_L2_PENALTY, transition_penalty),
        means,
        scales,
    )


def predict_line_marginals(spark: SparkSession, model: QualityModel) -> Column:
    """Return an array of (``line_no``, ``n_bytes``, ``p_good``) for non-blank lines of ``text``."""

    def predict_slice(texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts)
        chains = Chains(lines.offsets)
        n_lines = len(lines.numbers)
        standardized = (lines.features - model.means) / model.spreads
        index_batches = np.array_split(
            np.arange(n_lines), 1 + n_lines // _LINE_BATCH_SIZE
        )
        inputs = (
            _build_context_features(standardized, chains, indices)
            for indices in index_batches
        )
        columns = [lines.numbers, lines.lengths, model.field.marginals(inputs, chains)]
        structs = pa.StructArray.from_arrays(columns, list(_LINE_FIELDS))
        return pa.ListArray.from_arrays(lines.offsets.astype(np.int32), structs)

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_slice(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in _LINE_FIELDS.items()
    )
    return make_arrow_udf(spark, predict_batch, f"array<struct<{fields_ddl}>>")(
        to_utf8_bytes()
    )


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return one row per non-blank line, with ``doc_id``, its marginals and a ``good`` flag."""
    marginals_df = docs.select(
        "doc_id", predict_line_marginals(docs.sparkSession, model).alias("lines")
    )
    return marginals_df.select("doc_id", F.inline("lines")).withColumn(
        "good", F.col("p_good") >= 0.5
    )


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` (0 to 1), ``n_lines`` and ``n_bad_lines``.

    Blank lines are excluded, so null or empty text scores 0. A long text is scored as one chain.
    Rows are scored independently, including duplicates and null ids. Empty input gives empty
    output. Other columns are ignored, and no shuffle is needed.
    """
    marginals_df = docs.select(
        "doc_id", predict_line_marginals(docs.sparkSession, model).alias("lines")
    )
    good_bytes = F.aggregate(
        "lines", F.lit(0.0), lambda acc, x: acc + x.n_bytes * x.p_good
    )
    total_bytes = F.aggregate("lines", F.lit(0.0), lambda acc, x: acc + x.n_bytes)
    return marginals_df.select(
        "doc_id",
        F.zeroifnull(F.try_divide(good_bytes, total_bytes)).alias("score"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda line: line.p_good < 0.5)).alias("n_bad_lines"),
    )
