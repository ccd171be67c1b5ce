"""Latent semantic analysis using a randomised SVD of the passage TF-IDF matrix.

The matrix has one row per passage and one column per term. It is never materialised: tasks compute
its rows from the texts during multiplication. Only matrices with about ``rank`` values per term are
collected to the driver. The algorithm follows Halko, Martinsson and Tropp, "Finding structure with
randomness", 2011.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.words import Words
from loanlake.llm.workers import map_batches, iter_text_slices

PASSAGE_WORDS = 32

# Hash words into a fixed number of buckets to bound the size of the counts. Bucket 0 is padding.
_NUM_HASH_BUCKETS = 1 << 20
_OVERSAMPLING = 8
_NUM_STRIPES = 8
_STRIPE_SCHEMA = "stripe bigint, values binary"
_TASKS_PER_SUM = 1024
# Each task emits one vector per term, so it needs this much input to amortise the cost.
_PASSAGES_PER_TASK = 1 << 18
_ROWS_IN_CACHE = 256
_CELLS_IN_CACHE = 1024

# Sparse matrix rows, stored as two arrays of the same shape: column indices and values.
SparseRows = tuple[np.ndarray, np.ndarray]
RowReader = Callable[[pa.RecordBatch], Iterator[SparseRows]]


@dataclass(frozen=True)
class LatentSpaceConfig:
    """Size and fitting parameters for a latent space.

    Term frequencies and the SVD are both computed over all corpus and query passages.

    The vocabulary includes every query word. ``max_terms`` limits only the corpus-only words,
    which no query can match.
    """

    rank: int = 128
    max_terms: int = 16_384
    power_iterations: int = 0
    seed: int = 0


def _compute_hash_buckets(words: Words) -> np.ndarray:
    return np.maximum((words.hashes & (_NUM_HASH_BUCKETS - 1)).astype(np.int32), 1)


@dataclass(frozen=True)
class Vocabulary:
    """Term IDs and IDF weights. Out-of-vocabulary words map to term 0, which has zero weight."""

    term_of_slot: np.ndarray
    idf: np.ndarray

    def terms(self, words: Words) -> np.ndarray:
        """Return the term ID of each word."""
        return self.term_of_slot[_compute_hash_buckets(words)]


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings. A passage's embedding is the sum of its word embeddings.

    ``word_energy`` is the mean squared norm of a word embedding over the corpus.
    """

    vocabulary: Vocabulary
    term_vectors: np.ndarray
    singular_values: np.ndarray
    word_energy: float

    def embed(self, term_rows: np.ndarray) -> np.ndarray:
        """Return the embedding for each row of term IDs."""
        vectors = np.empty((len(term_rows), self.term_vectors.shape[1]), np.float32)
        for start in range(0, len(term_rows), _ROWS_IN_CACHE):
            block = slice(start, start + _ROWS_IN_CACHE)
            block_vectors = vectors[block]
            block_vectors[:] = 0
            for term_ids in term_rows[block].T:
                block_vectors += self.term_vectors.take(term_ids, axis=0)
        return vectors


def _split_into_stripes(values: np.ndarray) -> pa.RecordBatch:
    stripes = [
        stripe.tobytes() for stripe in np.array_split(values.ravel(), _NUM_STRIPES)
    ]
    return pa.record_batch({"stripe": range(_NUM_STRIPES), "values": stripes})


def _sum_over_tasks(
    partials_df: DataFrame, dtype: type, in_two_steps: bool = False
) -> np.ndarray | None:
    """Sum the per-task arrays from :func:`_split_into_stripes`, using one task per stripe.

    For very large task counts, set ``in_two_steps`` to pre-aggregate within groups of tasks.
    """

    def sum_stripe(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (value.as_buffer() for batch in batches for value in batch["values"])
        total = sum(np.frombuffer(buffer, dtype) for buffer in buffers)
        yield pa.record_batch({"stripe": [key[0].as_py()], "values": [total.tobytes()]})

    if in_two_steps:
        grouped_df = partials_df.withColumn(
            "group", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
        )
        partials_df = grouped_df.groupBy("stripe", "group").applyInArrow(
            sum_stripe, _STRIPE_SCHEMA
        )
    stripes = sorted(
        partials_df.groupBy("stripe").applyInArrow(sum_stripe, _STRIPE_SCHEMA).collect()
    )
    return (
        np.frombuffer(b"".join(row["values"] for row in stripes), dtype)
        if stripes
        else None
    )


def count_passage_frequencies(texts_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each hash bucket's document frequency over passages, and the total passage count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_HASH_BUCKETS, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                words = Words.of(batch["text"][text_slice])
                buckets = np.sort(
                    words.in_rows(_compute_hash_buckets(words), PASSAGE_WORDS)[0]
                )
                np.add.at(counts, buckets[np.diff(buckets, prepend=0) > 0], 1)
                counts[0] += len(buckets)
        if counts[0]:
            yield _split_into_stripes(counts)

    counts = _sum_over_tasks(
        map_batches(texts_df, count_partition, _STRIPE_SCHEMA),
        np.int64,
        in_two_steps=True,
    )
    if counts is None:
        return np.zeros(_NUM_HASH_BUCKETS, np.int64), 0
    return np.concatenate([[0], counts[1:]]), int(counts[0])


def _iter_tf_idf_rows(
    vocabulary: Broadcast, batch: pa.RecordBatch
) -> Iterator[SparseRows]:
    """Yield passage TF-IDF rows with one entry per word, scaled to an L2 norm of ``length``."""
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    for text_slice in iter_text_slices(batch["text"]):
        words = Words.of(batch["text"][text_slice])
        term_ids, row_offsets = words.in_rows(
            vocabulary.value.terms(words), PASSAGE_WORDS
        )
        term_ids.sort()
        idf = vocabulary.value.idf[term_ids]
        # Weight a term's occurrences 1, 3, 5, ... so they sum to the squared term frequency.
        prior_counts = positions - np.maximum.accumulate(
            positions * (np.diff(term_ids, prepend=0) > 0), axis=1
        )
        norms = np.sqrt(((2 * prior_counts + 1) * idf**2).sum(axis=1))
        target_norms = np.repeat(
            batch["length"][text_slice].to_numpy(), np.diff(row_offsets)
        )
        yield term_ids, idf * (target_norms / np.where(norms > 0, norms, 1)).astype(
            np.float32
        )[:, None]


def _iter_sparse_rows(batch: pa.RecordBatch) -> Iterator[SparseRows]:
    flat_columns = (batch[name].flatten().to_numpy() for name in ("terms", "values"))
    yield tuple(column.reshape(len(batch), -1) for column in flat_columns)


def _sparse_dense_matmul(rows: SparseRows, dense: np.ndarray) -> np.ndarray:
    """Multiply sparse rows by a dense matrix."""
    col_indices, values = rows
    product = np.empty((len(col_indices), 1, dense.shape[1]), np.float32)
    block_size = max(_CELLS_IN_CACHE // col_indices.shape[1], 1)
    for start in range(0, len(col_indices), block_size):
        block = slice(start, start + block_size)
        np.matmul(
            values[block, None],
            dense.take(col_indices[block], axis=0),
            out=product[block],
        )
    return product[:, 0]


def _transpose_sparse(rows: SparseRows) -> Iterator[tuple[np.ndarray, SparseRows]]:
    """Yield (column indices, transposed rows) for non-empty columns, grouped by similar length."""
    width = rows[0].shape[1]
    col_indices, values = (array.ravel() for array in rows)
    nonzero = np.flatnonzero(values)
    sorted_indices = (
        np.sort(col_indices[nonzero].astype(np.int64) << 32 | nonzero) & 0xFFFFFFFF
    )
    counts = np.bincount(col_indices[nonzero])
    nonempty_cols = np.flatnonzero(counts)
    counts = counts[nonempty_cols]
    offsets = np.cumsum(counts) - counts
    size_bins = np.ceil(2 * np.log2(counts))
    for size_bin in np.unique(size_bins):
        group = np.flatnonzero(size_bins == size_bin)
        positions = np.arange(counts[group].max())
        indices = sorted_indices.take(offsets[group, None] + positions, mode="clip")
        yield nonempty_cols[group], (
            indices // width,
            values[indices] * (positions < counts[group, None]),
        )


def _gram_matmul(
    matrix_df: DataFrame,
    read_rows: RowReader,
    basis: np.ndarray,
    both_sides: bool = False,
) -> np.ndarray:
    """Compute A^T A B in one pass for distributed A and basis B (B^T A^T A B if ``both_sides``)."""
    shape = (basis.shape[1] if both_sides else len(basis), basis.shape[1])
    broadcast_basis = matrix_df.sparkSession.sparkContext.broadcast(basis)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros(shape, np.float32)
        for rows in (rows for batch in batches for rows in read_rows(batch)):
            projections = _sparse_dense_matmul(rows, broadcast_basis.value)
            if both_sides:
                product += projections.T @ projections
            else:
                for col_indices, transposed_rows in _transpose_sparse(rows):
                    product[col_indices] += _sparse_dense_matmul(
                        transposed_rows, projections
                    )
        if product.any():
            yield _split_into_stripes(product)

    total = _sum_over_tasks(
        map_batches(matrix_df, multiply, _STRIPE_SCHEMA), np.float32, not both_sides
    )
    broadcast_basis.destroy()
    return np.zeros(shape, np.float32) if total is None else total.reshape(shape)


def _compute_principal_axes(
    gram: np.ndarray, rtol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return square roots of non-negligible eigenvalues and their eigenvectors, largest first."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    indices = np.flatnonzero(eigenvalues > eigenvalues.max(initial=0) * rtol)[::-1]
    return np.sqrt(eigenvalues[indices]).astype(np.float32), eigenvectors[
        :, indices
    ].astype(np.float32)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the column space, avoiding the large copies made by QR."""
    blocks = (block.astype(float) for block in np.array_split(matrix, _NUM_STRIPES))
    singular_values, axes = _compute_principal_axes(
        sum(block.T @ block for block in blocks), 1e-10
    )
    return matrix @ (axes / singular_values)


def randomised_svd(
    matrix_df: DataFrame,
    num_columns: int,
    settings: LatentSpaceConfig,
    read_rows: RowReader = _iter_sparse_rows,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse matrix's top singular values and right singular vectors (as columns).

    Each row of ``matrix_df`` must hold equal-length ``terms`` (column indices) and ``values``,
    unless ``read_rows`` derives them from other columns. Components with negligible singular values
    are dropped.
    """
    sketch_size = min(settings.rank + _OVERSAMPLING, num_columns)
    basis = np.random.default_rng(settings.seed).standard_normal(
        (num_columns, sketch_size), np.float32
    )
    for _ in range(1 + settings.power_iterations):
        basis = _orthonormalize(_gram_matmul(matrix_df, read_rows, basis))
    projected_gram = _gram_matmul(matrix_df, read_rows, basis, both_sides=True)
    singular_values, axes = _compute_principal_axes(projected_gram, 1e-5)
    return singular_values[: settings.rank], basis @ axes[:, : settings.rank]


def _build_vocabulary(
    corpus: DataFrame, queries: DataFrame, max_terms: int
) -> tuple[Vocabulary, np.ndarray, int, int]:
    """Build a vocabulary of all query words plus the top ``max_terms`` others by TF-IDF mass.

    Also return the fraction of corpus passages containing each term, and both passage counts.
    """
    corpus_counts, corpus_passages = count_passage_frequencies(corpus)
    query_counts, query_passages = count_passage_frequencies(queries)
    used_buckets = np.flatnonzero(corpus_counts + query_counts)
    corpus_counts = corpus_counts[used_buckets]
    query_counts = query_counts[used_buckets]
    idf = np.log(
        (corpus_passages + query_passages + 1) / (corpus_counts + query_counts + 0.5)
    )
    corpus_freqs = corpus_counts / max(corpus_passages, 1)
    tf_idf_mass = (corpus_freqs + query_counts / max(query_passages, 1)) * idf**2
    ranked = np.argsort(-tf_idf_mass, kind="stable")
    is_query_term = query_counts[ranked] > 0
    selected = ranked[is_query_term | (np.cumsum(~is_query_term) <= max_terms)]
    bucket_to_term = np.zeros(_NUM_HASH_BUCKETS, np.int32)
    bucket_to_term[used_buckets[selected]] = np.arange(1, len(selected) + 1)
    vocabulary = Vocabulary(
        bucket_to_term, np.append(0, idf[selected]).astype(np.float32)
    )
    return (
        vocabulary,
        np.append(0, corpus_freqs[selected]),
        corpus_passages,
        query_passages,
    )


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    settings: LatentSpaceConfig = LatentSpaceConfig(),
) -> LatentSpace:
    """Fit a latent space for matching queries to the corpus. Both need a valid ``text`` column.

    The queries get the same total weight as the corpus. Otherwise corpus topics would dominate
    every dimension, leaving none to distinguish between queries. Each individual query must still
    weigh less than a corpus topic, because dimensions with large singular values are scaled down.
    """
    corpus = corpus.select("text")
    queries = queries.select("text")
    vocabulary, corpus_freqs, corpus_passages, query_passages = _build_vocabulary(
        corpus, queries, settings.max_terms
    )
    row_norms = (
        max(corpus_passages, 1) ** -0.5,
        max(query_passages, 2 * settings.rank) ** -0.5,
    )
    weighted_corpus_df = corpus.withColumn("length", F.lit(row_norms[0]))
    weighted_queries_df = queries.withColumn("length", F.lit(row_norms[1]))
    sc = corpus.sparkSession.sparkContext
    num_partitions = (corpus_passages + query_passages) // _PASSAGES_PER_TASK
    texts_df = weighted_corpus_df.union(weighted_queries_df).coalesce(
        max(num_partitions, sc.defaultParallelism)
    )
    broadcast_vocabulary = sc.broadcast(vocabulary)
    singular_values, components = randomised_svd(
        texts_df,
        len(vocabulary.idf),
        settings,
        partial(_iter_tf_idf_rows, broadcast_vocabulary),
    )
    broadcast_vocabulary.destroy()

    # Singular values below a row's norm only separate near-duplicates, so avoid amplifying them.
    clipped_singular_values = np.maximum(singular_values, max(row_norms))
    term_vectors = vocabulary.idf[:, None] * components / clipped_singular_values
    word_energy = corpus_freqs @ (term_vectors**2).sum(axis=1) / PASSAGE_WORDS
    return LatentSpace(vocabulary, term_vectors, singular_values, float(word_energy))
