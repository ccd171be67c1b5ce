"""Detect benchmark contamination in training documents, including paraphrased items.

Candidate retrieval compares overlapping passages of every document with the passages of every
item by cosine similarity in a latent semantic space. That space represents rare words poorly, so
exact n-gram matches are retrieved as well. Each candidate is then verified by its word-level
longest common subsequence (LCS) and by whether the item's answer is present.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import compress, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanlake.llm.corpus import make_temp_column_name, sanitize_text
from loanlake.llm.latent_space import (
    PASSAGE_WORDS,
    LatentSpace,
    LatentSpaceConfig,
    fit_latent_space,
)
from loanlake.llm.words import Words
from loanlake.llm.workers import map_batches, iter_text_slices
from loanlake.sources.scratch import materialize_to_parquet

# Approximate size of each broadcast block of benchmark text. The corpus is scanned once per block.
BLOCK_BYTES = 8 << 20

_STRIDE = PASSAGE_WORDS // 2
_CLOSING_WORDS = 4
_COSINES_AT_ONCE = 1 << 18
_PAIRS_AT_ONCE = 1 << 13
_PLACE_SLOTS = 256
_RUN_FACTOR = 0x9E3779B97F4A7C15
_OPENING_BITS = 23
_LEAKS = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "answer_found": pa.bool_(),
    }
)

Candidate = tuple[int, int, int, float]


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for matching a document passage to a benchmark passage.

    A passage is a candidate if its cosine similarity is at least ``cosine_share`` times that of a
    verbatim copy, or if an exact n-gram match long enough to be a leak starts in it.

    A candidate is a leak if at least ``lcs_share`` of the benchmark passage's words, and no fewer
    than ``least_words``, appear in order within a window 1.5 times the passage length. If the
    item's answer is also present, the ``answered_*`` thresholds apply instead. Items below the
    minimum word count must match in full. Items with fewer than ``shortest_item`` words are
    ignored, as they are too likely to match by chance.
    """

    cosine_share: float = 0.45
    lcs_share: float = 0.6
    least_words: int = 11
    answered_lcs_share: float = 0.45
    answered_least_words: int = 9
    shortest_item: int = 4

    def words_needed(self, length: int, answered: bool) -> int:
        """Return the minimum LCS length needed to match a benchmark passage of ``length`` words."""
        min_ratio = self.answered_lcs_share if answered else self.lcs_share
        min_words = self.answered_least_words if answered else self.least_words
        return min(length, max(min_words, ceil(min_ratio * length)))

    def shortest_run(self, length: int) -> int:
        """Return the smallest n-gram size that can be a leak of a passage of ``length`` words."""
        return min(self.words_needed(length, answered) for answered in (False, True))


def compute_lcs_length(
    position_masks: dict[int, int], length: int, words: list[int]
) -> int:
    """Return the length of the longest common subsequence of a pattern and ``words``.

    ``position_masks`` maps each word to a bitmask of its positions in the pattern. Implements the
    bit-parallel recurrence of Hyyrö, "Bit-parallel LCS-length computation revisited", 2004.
    """
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, map(position_masks.get, words)):
        matches = unmatched & mask
        unmatched = (unmatched + matches) | (unmatched - matches)
    return length - (unmatched & full_mask).bit_count()


@dataclass(frozen=True)
class BenchmarkPassage:
    """Up to ``PASSAGE_WORDS`` words of a benchmark item, with the data needed to verify a match."""

    item_id: int | None
    length: int
    places: dict[int, int]
    answer: bytes
    words_after: int

    def verify(
        self, document: np.ndarray, start: int, rules: LeakThresholds
    ) -> tuple[float, bool, int] | None:
        """Check for a leak near word offset ``start`` of the document.

        Return (LCS ratio, answer found, first word offset), or None if there is no leak.
        """
        context_start = max(start - _STRIDE, 0)
        context_end = start + PASSAGE_WORDS + _STRIDE
        context = document[context_start:context_end].tolist()
        if self._in_order(context) < rules.words_needed(self.length, answered=True):
            return None
        window_size = self.length * 3 // 2
        lcs_length, offset = max(
            (self._in_order(context[offset : offset + window_size]), offset)
            for offset, word in enumerate(context)
            if word in self.places
        )
        answer_window = document[context_start : context_end + 2 * self.words_after]
        answered = bool(self.answer) and self.answer in answer_window.tobytes()
        if lcs_length < rules.words_needed(self.length, answered):
            return None
        return lcs_length / self.length, answered, context_start + offset

    def _in_order(self, words: list[int]) -> int:
        return compute_lcs_length(self.places, self.length, words)


def _hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each start offset."""
    keys = np.zeros(len(starts), np.uint64)
    for position in range(length):
        keys += hashes[position:][starts]
        keys *= _RUN_FACTOR
    return keys


def _compute_prefix_buckets(
    hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return (_hash_ngrams(hashes, starts, length) >> (64 - _OPENING_BITS)).view(np.int64)


@dataclass(frozen=True)
class RunIndex:
    """A sorted hash index from the shortest n-grams that can be a leak to their passages.

    ``openings`` is a bitmap of n-gram prefix hashes that rejects most positions in one lookup.
    """

    lengths: list[int]
    openings: np.ndarray
    keys: np.ndarray
    passages: np.ndarray

    @classmethod
    def of(
        cls, words: Words, spans: list[tuple[int, int]], rules: LeakThresholds
    ) -> "RunIndex":
        """Build the index from passages given as (offset in the flat word array, length) spans."""
        span_starts, span_sizes = np.array(spans, np.int64).reshape(-1, 2).T
        ngram_sizes = np.array(
            [rules.shortest_run(size) for _, size in spans], np.int64
        )
        passage_indices, positions = np.nonzero(
            np.arange(PASSAGE_WORDS) <= (span_sizes - ngram_sizes)[:, None]
        )
        starts = span_starts[passage_indices] + positions
        lengths = np.unique(ngram_sizes).tolist()
        keys = np.empty(len(starts), np.uint64)
        for length in lengths:
            length_mask = ngram_sizes[passage_indices] == length
            keys[length_mask] = _hash_ngrams(words.hashes, starts[length_mask], length)
        prefix_bitmap = np.zeros(1 << _OPENING_BITS, bool)
        prefix_bitmap[
            _compute_prefix_buckets(words.hashes, starts, min(lengths, default=0))
        ] = True
        order = np.argsort(keys)
        return cls(lengths, prefix_bitmap, keys[order], passage_indices[order])

    def find(self, words: Words) -> np.ndarray:
        """Return sorted n-gram matches as rows of text index, word offset, ``passages`` range."""
        min_length = min(self.lengths, default=1)
        starts = np.arange(len(words.hashes) - min_length + 1)
        starts = starts[
            self.openings[_compute_prefix_buckets(words.hashes, starts, min_length)]
        ]
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        match_chunks = [np.empty((0, 4), np.int64)]
        for length in self.lengths:
            in_bounds = starts + length <= words.offsets[text_indices + 1]
            starts = starts[in_bounds]
            text_indices = text_indices[in_bounds]
            keys = _hash_ngrams(words.hashes, starts, length)
            low, high = (
                np.searchsorted(self.keys, keys, side) for side in ("left", "right")
            )
            matches = np.column_stack(
                [text_indices, starts - words.offsets[text_indices], low, high]
            )
            match_chunks.append(matches[low < high])
        matches = np.concatenate(match_chunks)
        return matches[np.lexsort((matches[:, 1], matches[:, 0]))]


@dataclass(frozen=True)
class OrderScreen:
    """A batched LCS prefilter that only drops candidates that would fail verification.

    Vectorizes the recurrence in :func:`compute_lcs_length`. ``places`` has one row per benchmark
    passage, with words bucketed by the low bits of their hash. Collisions can only overestimate
    the LCS length, so there are no false negatives.
    """

    places: np.ndarray
    least_words: np.ndarray

    @classmethod
    def of(
        cls, passages: list[BenchmarkPassage], rules: LeakThresholds
    ) -> "OrderScreen":
        """Build the lookup table of word position bitmasks for the passages."""
        position_masks = np.zeros((len(passages), _PLACE_SLOTS), np.uint32)
        for row, passage in zip(position_masks, passages):
            for word, mask in passage.places.items():
                row[word % _PLACE_SLOTS] |= mask
        return cls(
            position_masks,
            np.array([rules.words_needed(p.length, True) for p in passages]),
        )

    def passing(
        self, words: Words, candidates: Iterator[Candidate]
    ) -> Iterator[Candidate]:
        """Yield the results of :func:`generate_candidates` that may meet the LCS threshold."""
        while batch := list(islice(candidates, _PAIRS_AT_ONCE)):
            text_indices, starts, passage_indices, _ = map(np.array, zip(*batch))
            context_offsets = np.arange(-_STRIDE, PASSAGE_WORDS + _STRIDE)[:, None]
            hashes = words.hashes.take(
                words.offsets[text_indices] + starts + context_offsets, mode="clip"
            )
            unmatched = ~np.zeros(len(batch), np.uint32)
            for masks in self.places[passage_indices, hashes % _PLACE_SLOTS]:
                matches = unmatched & masks
                unmatched = (unmatched + matches) | (unmatched - matches)
            yield from compress(
                batch, np.bitwise_count(~unmatched) >= self.least_words[passage_indices]
            )


@dataclass(frozen=True)
class QueryBlock:
    """Benchmark passages with their unit vectors, cosine thresholds, n-gram index and prefilter."""

    passages: list[BenchmarkPassage]
    directions: np.ndarray
    least_cosines: np.ndarray
    runs: RunIndex
    screen: OrderScreen

    @classmethod
    def of(
        cls, items: pa.Table, space: LatentSpace, rules: LeakThresholds
    ) -> "QueryBlock":
        """Split items (``item_id``, full ``text``, ``answer``) into overlapping passages.

        The overlap guarantees that any quote long enough to be a leak has the required number of
        words within a single passage.
        """
        stride = PASSAGE_WORDS + 1 - rules.words_needed(PASSAGE_WORDS, answered=False)
        words, answers = (
            Words.of(items[name].combine_chunks()) for name in ("text", "answer")
        )
        terms = Words(space.vocabulary.terms(words), words.offsets)
        passages, term_rows, spans = [], [], []
        for item_idx, item_id in enumerate(items["item_id"].to_pylist()):
            num_words = len(words[item_idx])
            if num_words < rules.shortest_item:
                continue
            suffix = words[item_idx][num_words - min(_CLOSING_WORDS, num_words // 4) :]
            answer = (answers[item_idx] if len(answers[item_idx]) else suffix).tobytes()
            last_start = max(num_words - PASSAGE_WORDS, 0)
            for start in np.linspace(
                0, last_start, 1 + ceil(last_start / stride), dtype=int
            ).tolist():
                span = slice(start, start + PASSAGE_WORDS)
                position_masks: dict[int, int] = {}
                for position, word in enumerate(words[item_idx][span].tolist()):
                    position_masks[word] = position_masks.get(word, 0) | 1 << position
                passages.append(
                    BenchmarkPassage(
                        item_id,
                        num_words - last_start,
                        position_masks,
                        answer,
                        last_start - start,
                    )
                )
                term_rows.append(
                    np.pad(
                        terms[item_idx][span],
                        (0, PASSAGE_WORDS - num_words + last_start),
                    )
                )
                spans.append((words.offsets[item_idx] + start, num_words - last_start))

        vectors = space.embed(np.array(term_rows, np.int32).reshape(-1, PASSAGE_WORDS))
        norms = _compute_l2_norms(vectors)
        # Unrelated words lower a verbatim copy's cosine if it is short or straddles two passages.
        extra_word_counts = np.array(
            [max(PASSAGE_WORDS - p.length, _STRIDE // 2) for p in passages]
        )
        verbatim_cosines = norms / np.sqrt(
            norms**2 + extra_word_counts * space.word_energy
        )
        min_cosines = (rules.cosine_share * verbatim_cosines).astype(np.float32)
        ngram_index = RunIndex.of(words, spans, rules)
        prefilter = OrderScreen.of(passages, rules)
        return cls(
            passages, vectors / norms[:, None], min_cosines, ngram_index, prefilter
        )


def _compute_l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) + np.float32(1e-12)


def generate_candidates(
    words: Words, space: LatentSpace, block: QueryBlock
) -> Iterator[Candidate]:
    """Yield passage pairs that meet the cosine threshold or share an indexed n-gram.

    Each candidate is (text index, start word offset, benchmark passage index, cosine similarity).
    """
    term_rows, row_offsets = words.in_rows(space.vocabulary.terms(words), _STRIDE)
    row_to_text = np.repeat(np.arange(len(row_offsets) - 1), np.diff(row_offsets))
    half_vectors = space.embed(term_rows)
    vectors = half_vectors.copy()
    np.add(
        half_vectors[:-1],
        half_vectors[1:],
        out=vectors[:-1],
        where=(row_to_text[:-1] == row_to_text[1:])[:, None],
    )
    vectors /= _compute_l2_norms(vectors)[:, None]
    ngram_matches = block.runs.find(words)
    match_rows = row_offsets[ngram_matches[:, 0]] + ngram_matches[:, 1] // _STRIDE
    batch_size = 1 + _COSINES_AT_ONCE // (1 + len(block.passages))
    for batch_start in range(0, len(vectors), batch_size):
        cosines = vectors[batch_start : batch_start + batch_size] @ block.directions.T
        is_candidate = cosines >= block.least_cosines
        match_slice = slice(
            *np.searchsorted(match_rows, [batch_start, batch_start + batch_size])
        )
        for row, (low, high) in zip(
            match_rows[match_slice].tolist(), ngram_matches[match_slice, 2:].tolist()
        ):
            is_candidate[row - batch_start, block.runs.passages[low:high]] = True
        candidate_indices = np.flatnonzero(is_candidate)
        rows, passage_indices = np.unravel_index(candidate_indices, cosines.shape)
        text_indices = row_to_text[batch_start + rows]
        starts = (batch_start + rows - row_offsets[text_indices]) * _STRIDE
        yield from zip(
            *(
                array.tolist()
                for array in (
                    text_indices,
                    starts,
                    passage_indices,
                    cosines.flat[candidate_indices],
                )
            )
        )


def _search_benchmark_block(
    texts_df: DataFrame, space: Broadcast, block: Broadcast, rules: LeakThresholds
) -> DataFrame:
    def find_batch_leaks(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = Words.of(batch["text"])
        best_matches: dict[tuple[int, int | None], tuple] = {}
        candidates = generate_candidates(words, space.value, block.value)
        for text_idx, start, passage_idx, cosine in block.value.screen.passing(
            words, candidates
        ):
            passage = block.value.passages[passage_idx]
            current_best = best_matches.get((text_idx, passage.item_id), ())
            has_perfect_match = current_best[:2] == (1, True)
            if not has_perfect_match and (
                leak := passage.verify(words[text_idx], start, rules)
            ):
                best_matches[text_idx, passage.item_id] = max(
                    current_best, (*leak, cosine)
                )
        for (text_idx, item_id), (
            lcs_share,
            answered,
            first_word,
            cosine,
        ) in best_matches.items():
            yield batch["doc_id"][
                text_idx
            ].as_py(), item_id, first_word, cosine, lcs_share, answered

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                leaks = pa.array(find_batch_leaks(batch[row_slice]), pa.struct(_LEAKS))
                yield pa.RecordBatch.from_struct_array(leaks)

    return map_batches(texts_df, search_batches, from_arrow_schema(_LEAKS))


def find_leaks(
    docs_df: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    rules: LeakThresholds = LeakThresholds(),
    config: LatentSpaceConfig = LatentSpaceConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Each row has ``doc_id``, ``item_id`` and details of the best match: ``first_word`` (its word
    offset in the document), ``cosine``, ``lcs_share`` and ``answer_found``. Matching ignores case
    and punctuation.

    ``answer_column`` holds the items' answers. An item without an answer is treated as a completion
    task, using up to its last four words as the answer. Null or empty items never match. Items with
    the same ID, including null, count as one item.

    Null or empty documents never match, and long documents are searched in full. Rows are searched
    independently, and those with the same ID, including null, are aggregated to their best match.
    If either input is empty, the result is empty. Other columns are ignored.

    The corpus is scanned three times to fit the latent space, once more per power iteration, and
    once per ``block_bytes`` of benchmark text for the search. It is never shuffled.
    """
    sc = docs_df.sparkSession.sparkContext
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    answer = F.lit("") if answer_column is None else sanitize_text(answer_column)
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"),
        F.concat_ws(" ", sanitize_text(), answer).alias("text"),
        answer.alias("answer"),
    )
    items_df = materialize_to_parquet(items_df.distinct())
    space = fit_latent_space(texts_df, items_df, config)
    broadcast_space = sc.broadcast(space)

    num_blocks = (
        1 + (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    )
    block_results = []
    for block_idx in range(num_blocks):
        block_df = items_df.where(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_idx
        )
        broadcast_block = sc.broadcast(QueryBlock.of(block_df.toArrow(), space, rules))
        block_results.append(
            materialize_to_parquet(
                _search_benchmark_block(
                    texts_df, broadcast_space, broadcast_block, rules
                )
            )
        )
        broadcast_block.destroy()
    broadcast_space.destroy()
    best_match = F.max(
        F.struct("lcs_share", "answer_found", "first_word", "cosine")
    ).alias("best")
    leaks_df = (
        reduce(DataFrame.union, block_results)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
    )
    return leaks_df.select("doc_id", "item_id", "best.*").select(_LEAKS.names)


def flag_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return each document's ``contaminated`` flag, sorted ``item_ids`` and maximum ``lcs_share``.

    ``leaks_df`` comes from :func:`find_leaks`. Rows with the same ``doc_id`` get the same result.
    """
    leaks_by_doc_df = leaks_df.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("lcs_share").alias("lcs_share"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaking_id"))
    return (
        docs_df.select("doc_id")
        .join(leaks_by_doc_df, join_condition, "left")
        .select(
            "doc_id",
            F.col("lcs_share").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
            F.coalesce("lcs_share", F.lit(0.0)).alias("lcs_share"),
        )
    )


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in the output of :func:`find_leaks`."""
    join_key = make_temp_column_name("leaking_id")
    contaminated_ids_df = leaks_df.select(F.col("doc_id").alias(join_key))
    return docs_df.join(
        contaminated_ids_df, F.col("doc_id").eqNullSafe(F.col(join_key)), "left_anti"
    )
