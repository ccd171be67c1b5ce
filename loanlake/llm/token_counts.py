"""Token counting with a compiled transducer, without materializing the tokens.

A long text is split into chunks at arbitrary offsets, even mid-word, and the chunks are distributed
across tasks. A chunk's entry state is not known in advance, so each gets a *state map* from every
possible entry state to the exit state and the number of tokens emitted. Map composition is
associative, so a prefix scan combines n chunks in log n steps (Mytkowicz, Musuvathi and Schulte,
"Data-parallel finite-state machines", 2014).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanlake.llm.corpus import to_utf8_bytes, sanitize_text
from loanlake.llm.transducer import Transducer, compiled
from loanlake.llm.word_bpe import START, is_word_bpe, broadcast_tokenizer
from loanlake.llm.workers import make_arrow_udf, map_batches, iter_text_slices
from loanlake.sources.scratch import materialize_to_parquet

CHUNK_CHARACTERS = 1 << 15

_LOOKBACK = 128
_PHASES = 32
_CHUNK = ["row", "doc_id", "n_bytes", "chunks", "chunk"]
_CHUNKS = pa.schema(
    {
        **dict.fromkeys(_CHUNK, pa.int64()),
        "entries": pa.list_(pa.string()),
        "text": pa.binary(),
    }
)


def _broadcast_definition(docs: DataFrame, tokenizer_path: str | None) -> Broadcast:
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    if not is_word_bpe(definition.value):
        raise ValueError(
            f"{tokenizer_path} is not a word-level BPE tokenizer, so it can't be compiled"
        )
    return definition


def _with_byte_size(docs: DataFrame) -> DataFrame:
    n_bytes = F.octet_length(to_utf8_bytes()).cast("bigint").alias("n_bytes")
    return docs.select(
        F.col("doc_id").cast("bigint"), n_bytes, sanitize_text().alias("text")
    )


def _guess_end_states(transducer: Transducer, preceding_text: str) -> list[str]:
    """Predict the possible end states of a text from its trailing characters.

    The prediction is exact after a space. Otherwise, runs from different offsets quickly converge
    to the same state, except in a repeating pattern, where the state depends on the phase.
    """
    _, space, word = preceding_text.rpartition(" ")
    suffixes = [
        word[offset:] for offset in range(min(1 if space else _PHASES, len(word)))
    ]
    return sorted(set(transducer.run([START] * len(suffixes), suffixes)[0])) or [START]


def _chunks(texts: DataFrame, definition: Broadcast, size: int) -> DataFrame:
    """Return one row per chunk, with preprocessed ``text`` and likely entry states in ``entries``."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transducer = compiled(definition.value)
        for document in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            text = transducer.rules.prepare(document["text"]) + " "
            starts = range(0, len(text), size)
            chunks = [
                {
                    **document,
                    "chunks": len(starts),
                    "chunk": chunk_index,
                    "entries": _guess_end_states(
                        transducer, text[max(start - _LOOKBACK, 0) : start]
                    ),
                    "text": text[start : start + size].encode(errors="surrogatepass"),
                }
                for chunk_index, start in enumerate(starts)
            ]
            yield pa.RecordBatch.from_pylist(chunks, _CHUNKS)

    indexed_df = texts.withColumn("row", F.monotonically_increasing_id())
    return materialize_to_parquet(
        map_batches(indexed_df, split_into_chunks, from_arrow_schema(_CHUNKS))
    )


def _compute_transitions(chunks: DataFrame, definition: Broadcast) -> DataFrame:
    """Compute the transition ``move`` (exit ``state``, ``tokens``) per chunk and ``entry`` state."""
    transition_type = pa.struct({"state": pa.string(), "tokens": pa.int64()})

    def run_transducer(entry_states: pa.Array, texts: pa.Array) -> pa.Array:
        transitions = []
        for row_slice in iter_text_slices(texts):
            decoded = [
                text.decode(errors="surrogatepass")
                for text in texts[row_slice].to_pylist()
            ]
            transitions += zip(
                *compiled(definition.value).run(
                    entry_states[row_slice].to_pylist(), decoded
                )
            )
        return pa.array(transitions, transition_type)

    transition_udf = make_arrow_udf(
        chunks.sparkSession, run_transducer, "struct<state: string, tokens: bigint>"
    )
    exploded_df = chunks.repartition("row", "chunk").withColumn(
        "entry", F.explode("entries")
    )
    return materialize_to_parquet(
        exploded_df.select(
            *_CHUNK, "entry", transition_udf("entry", "text").alias("move")
        )
    )


def _build_state_maps(chunks: DataFrame, definition: Broadcast) -> DataFrame:
    """Build each chunk's state ``map``, covering every exit state of the previous chunk."""
    transitions = _compute_transitions(chunks, definition)
    while True:
        reachable_states = transitions.where("chunk + 1 < chunks").selectExpr(
            "row", "chunk + 1 AS chunk", "move.state AS entry"
        )
        missing_states = reachable_states.join(
            transitions, reachable_states.columns, "left_anti"
        )
        if missing_states.isEmpty():
            map_entries = F.collect_list(F.struct("entry", "move"))
            return transitions.groupBy(_CHUNK).agg(
                F.map_from_entries(map_entries).alias("map")
            )
        missing_by_chunk = missing_states.groupBy("row", "chunk").agg(
            F.collect_set("entry").alias("entries")
        )
        pending_chunks = chunks.drop("entries").join(missing_by_chunk, ["row", "chunk"])
        transitions = materialize_to_parquet(
            transitions.union(_compute_transitions(pending_chunks, definition))
        )


def _compose_state_maps(first: Column, second: Column) -> Column:
    def compose_transition(_: Column, transition: Column) -> Column:
        next_transition = second[transition["state"]]
        return next_transition.withField(
            "tokens", transition["tokens"] + next_transition["tokens"]
        )

    return F.coalesce(F.transform_values(first, compose_transition), second)


def _scan_token_counts(
    texts: DataFrame, definition: Broadcast, chunk_characters: int
) -> DataFrame:
    chunks = _chunks(texts, definition, chunk_characters)
    max_chunk_index = chunks.agg(F.max("chunk")).first()[0] or 0
    chunk_window = Window.partitionBy("row").orderBy("chunk")
    state_maps = _build_state_maps(chunks, definition)
    for step in range(max_chunk_index.bit_length()):
        lagged_df = state_maps.withColumn(
            "earlier", F.lag("map", 1 << step).over(chunk_window)
        )
        state_maps = lagged_df.withColumn(
            "map", _compose_state_maps(F.col("earlier"), F.col("map"))
        )
    return state_maps.select(
        *_CHUNK[1:], F.col("map")[START]["tokens"].alias("n_tokens")
    )


def compute_running_token_counts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Return the cumulative ``n_tokens`` emitted through each ``chunk`` of a document's ``chunks``.

    Use this to find where a long text exhausts a token budget. An empty text has one chunk.
    """
    return _scan_token_counts(
        _with_byte_size(docs),
        _broadcast_definition(docs, tokenizer_path),
        chunk_characters,
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_path`` points to a word-level BPE tokenizer's JSON file. Counts match those of the
    ``tokenizers`` library without added special tokens; a special token's literal string in the
    text counts as that token. Single-chunk texts are counted without a prefix scan or shuffle.

    Null or empty text has 0 bytes and 0 tokens. Rows are counted independently, including
    duplicates and null ids. Empty input gives empty output. Other columns are ignored.
    """
    definition = _broadcast_definition(docs, tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        transducer = compiled(definition.value)
        counts = []
        for row_slice in iter_text_slices(texts):
            prepared = [
                transducer.rules.prepare(text) + " "
                for text in texts[row_slice].to_pylist()
            ]
            counts += transducer.run([START] * len(prepared), prepared)[1].tolist()
        return pa.array(counts, pa.int64())

    texts = _with_byte_size(docs)
    is_long = F.col("n_bytes") >= chunk_characters
    n_tokens = make_arrow_udf(docs.sparkSession, count_batch_tokens, "bigint")(
        "text"
    ).alias("n_tokens")
    short_doc_counts = texts.where(~is_long).select("doc_id", "n_bytes", n_tokens)
    running_counts = _scan_token_counts(
        texts.where(is_long), definition, chunk_characters
    )
    return short_doc_counts.union(
        running_counts.where("chunk + 1 = chunks").select(short_doc_counts.columns)
    )
