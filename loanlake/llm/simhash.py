"""Near-duplicate detection with SimHash and an exact, tiled comparison of the fingerprints.

Flipping a bit changes the population count (popcount) by one, so the popcount difference of two
fingerprints is a lower bound on their Hamming distance. Splitting the 64 bits into segments and
summing the per-segment differences gives a tighter bound, which prunes far more pairs.

Fingerprints with the same segment popcounts form a *cell*, which is split into *tiles* of bounded
size. Each tile is joined only to neighbouring cells, so tile pairs whose popcounts differ by more
than the Hamming radius are never generated. The remaining pairs are compared exhaustively in NumPy.
"""

import re
from collections.abc import Iterator
from itertools import pairwise, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanlake.llm.corpus import select_documents, to_utf8_bytes, text_hash
from loanlake.llm.workers import SLICE_BYTES, make_arrow_udf, map_batches
from loanlake.operators.graphs import connected_components
from loanlake.operators.skew import join_lookup
from loanlake.sources.scratch import materialize_to_parquet

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_ROWS = 1024

_BITS = 64
_MOST_SEGMENTS = 16
_WHITE_SPACE = re.compile(rb"\s")


def _iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace and yield the words in batches of bounded size."""
    start = 0
    while separator := _WHITE_SPACE.search(text, start + SLICE_BYTES):
        yield text[start : separator.start()].split()
        start = separator.end()
    yield text[start:].split()


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's unsigned SimHash: the bits set in over half of its XXH64 shingle hashes.

    Only ASCII letters are lowercased. Text with too few words is one shingle; no words gives 0.
    """
    bit_counts, n_shingles, words = np.zeros(_BITS, np.int64), 0, []
    for batch in _iter_word_batches(text.lower()):
        words += batch
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
        words = words[len(hashes) :]
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), SEED)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.uint64)[0])


def _choose_segment_boundaries(n_fingerprints: int, tile_rows: int) -> list[int]:
    """Return boundaries for the fewest segments that keep the expected cell size within one tile."""
    for n_segments in range(1, _MOST_SEGMENTS + 1):
        boundaries = [_BITS * i // n_segments for i in range(n_segments + 1)]
        widths = (end - start for start, end in pairwise(boundaries))
        if (
            n_fingerprints * prod(comb(2 * width, width) / 4**width for width in widths)
            <= tile_rows
        ):
            break
    return boundaries


def _segment_popcount(start: int, end: int) -> Column:
    return F.bit_count(
        F.shiftrightunsigned(F.shiftleft("fingerprint", start), _BITS - end + start)
    )


def _enumerate_neighbour_offsets(n_segments: int, radius: int) -> list[tuple[int, ...]]:
    """List all per-segment popcount offsets reachable with at most ``radius`` bit flips."""
    if not n_segments:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (delta, *rest)
        for delta in deltas
        for rest in _enumerate_neighbour_offsets(n_segments - 1, radius - abs(delta))
    ]


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) array of edges to a forest with the same connected components."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while ((edge_roots := roots[node_indices])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all pairs within the radius.

    ``fingerprints`` must hold distinct ``fingerprint`` values as signed 64-bit integers.
    """
    boundaries = _choose_segment_boundaries(fingerprints.count(), tile_rows)
    cell = F.array(*(_segment_popcount(*segment) for segment in pairwise(boundaries)))
    cells = fingerprints.select("fingerprint", cell.alias("cell"))
    tile_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    tile_key = F.struct(
        "cell", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part")
    )
    tiles = materialize_to_parquet(
        join_lookup(cells, tile_counts, ["cell"], "inner")
        .groupBy(tile_key.alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    zero_offset = (0,) * (len(boundaries) - 1)
    forward_offsets = (
        ", ".join(map(str, offset))
        for offset in _enumerate_neighbour_offsets(len(zero_offset), radius)
        if offset >= zero_offset
    )
    offsets = F.expr(
        f"explode(array({', '.join(f'array({offset})' for offset in forward_offsets)})) AS step"
    )
    neighbour_cell = F.zip_with(
        "tile.cell", "step", lambda popcount, delta: popcount + delta
    )
    candidate_pairs = (
        tiles.select("tile", offsets)
        .select("tile", neighbour_cell.alias("cell"))
        .join(tiles.select("tile.cell", F.col("tile").alias("partner")), "cell")
        .filter("tile <= partner")
        .join(tiles, "tile")
        .join(tiles.toDF("partner", "partners"), "partner")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.zeros((2, 0), np.uint64)]
            for pair in zip(*batch.columns):
                left, right = (side.values.to_numpy().view(np.uint64) for side in pair)
                matches = np.flatnonzero(
                    np.bitwise_count(left[:, None] ^ right) <= radius
                )
                if len(matches):
                    rows, columns = np.divmod(matches, len(right))
                    edges.append(
                        _build_spanning_forest(np.stack([left[rows], right[columns]]))
                    )
            yield pa.record_batch(
                list(np.hstack(edges).view(np.int64)), names=["one", "other"]
            )

    return map_batches(
        candidate_pairs.select("members", "partners"),
        compare_tiles,
        "one bigint, other bigint",
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``radius``.

    Returns one row per document: ``doc_id``, ``fingerprint`` (a signed 64-bit integer),
    ``component_id`` (the group's smallest non-null id) and ``text_hash``. Only distinct
    fingerprints are compared, so exact duplicates add no comparisons.

    Null and empty texts have fingerprint 0 and are matched like any other. Long texts are hashed in
    full. Tied bits are set to 0. Duplicate rows are preserved, and empty input gives empty output.
    Other columns are ignored.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    fingerprint_expr = make_arrow_udf(
        docs.sparkSession, compute_fingerprints, "bigint"
    )(to_utf8_bytes())
    doc_fingerprints = materialize_to_parquet(
        docs.select(
            "doc_id",
            fingerprint_expr.alias("fingerprint"),
            text_hash().alias("text_hash"),
        )
    )
    distinct_df = materialize_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_df, radius, tile_rows)
    )
    matched_df = materialize_to_parquet(
        components.toDF("fingerprint", "component").join(distinct_df, "fingerprint")
    )
    component_min_ids = matched_df.groupBy("component").agg(
        F.min("first_id").alias("smallest_id")
    )
    matched_min_ids = join_lookup(matched_df, component_min_ids, ["component"]).select(
        "fingerprint", "smallest_id"
    )
    component_id = F.coalesce("smallest_id", "first_id").alias("component_id")
    component_lookup = distinct_df.join(matched_min_ids, "fingerprint", "left").select(
        "fingerprint", component_id
    )
    doc_components = join_lookup(doc_fingerprints, component_lookup, ["fingerprint"])
    return doc_components.select("doc_id", "fingerprint", "component_id", "text_hash")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the smallest ``doc_id``."""
    doc_components = find_near_duplicates(docs, shingle_words, radius)
    return select_documents(docs, doc_components.filter("doc_id <=> component_id"))
