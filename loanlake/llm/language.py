"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary made of its most frequent words. A text is
compressed with every dictionary and assigned the language that gives the smallest output. If the
margin over the runner-up is too small, the text is rejected as unidentified.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.corpus import get_shuffle_partitions, sanitize_text
from loanlake.llm.workers import make_arrow_udf
from loanlake.sources.scratch import materialize_to_parquet

UNDETERMINED = "und"
MIN_MARGIN = 0.02
# Total size limit for the broadcast dictionaries. With many languages, each one is shrunk to fit.
MODEL_BYTES = 32 << 20

_COMPRESSION_LEVEL = 7
# Compress in blocks, or a long text would match its own content more than the dictionary.
_BLOCK_BYTES = 4096
# Zstandard stores nearly incompressible blocks raw, giving the same size for every dictionary.
# This padding always compresses, so even the few matches in a short text affect the size.
_PADDING = bytes(64)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()
_MULTI_SPACE_PATTERN = re.compile(b"  +")
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries by language, ordered from most to least frequent language."""

    dictionaries: dict[str, bytes]


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, strip digits and punctuation, and surround words with single spaces."""
    return _MULTI_SPACE_PATTERN.sub(
        b" ",
        f" {text.lower()} ".encode().translate(
            _WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION
        ),
    )


def _extract_distinct_words(max_word_chars: int) -> Column:
    """Extract distinct words from ``text``, normalized as in :func:`_normalize_text`.

    Words longer than ``max_word_chars`` are split into chunks.
    """
    normalized = F.regexp_replace(F.lower("text"), r"[\p{Digit}\p{Punct}]+", "")
    return F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(rf"\S{{1,{max_word_chars}}}"), 0)
    )


def _limit_to_byte_budget(
    df: DataFrame, byte_budget: int, *group_cols: Column | str
) -> DataFrame:
    """Keep each group's rows in descending ``rank`` order until their ``bytes`` reach the budget."""
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("rank"))
    preceding_bytes = F.sum("bytes").over(
        rank_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("bytes")
    return (
        df.withColumn("before", preceding_bytes)
        .filter(F.col("before") < byte_budget)
        .drop("before")
    )


def _select_top_words(word_counts: DataFrame, byte_budget: int) -> DataFrame:
    """Return each language's top words by ``count`` that fill the budget, with their ``rank``.

    Candidates are pruned first so that no task receives a whole vocabulary: by a minimum count
    derived from the total bytes per count, then within salted groups, since many words may tie.
    """
    words = word_counts.withColumn("bytes", F.octet_length("word") + 1)
    bytes_by_count = words.groupBy("lang", F.col("count").alias("rank")).agg(
        F.sum("bytes").alias("bytes")
    )
    min_counts = (
        _limit_to_byte_budget(bytes_by_count, byte_budget, "lang")
        .groupBy("lang")
        .agg(F.min("rank").alias("least"))
    )
    candidates = (
        words.join(F.broadcast(min_counts), "lang")
        .filter(F.col("count") >= F.col("least"))
        .select(
            "lang", "bytes", F.struct("count", F.xxhash64("word"), "word").alias("rank")
        )
    )
    salt = F.pmod(
        F.xxhash64("rank.word"), F.lit(get_shuffle_partitions(word_counts.sparkSession))
    )
    return _limit_to_byte_budget(
        _limit_to_byte_budget(candidates, byte_budget, "lang", salt),
        byte_budget,
        "lang",
    )


def fit_language_model(
    docs: DataFrame, dictionary_bytes: int = 1 << 16, max_word_chars: int = 16
) -> LanguageModel:
    """Build a dictionary for each non-null ``lang`` with at least one text containing a letter.

    Each dictionary holds the language's words with the highest document frequency, counted exactly
    over all such texts. Ties are broken by word hash, so the result is independent of row order.
    Runs longer than ``max_word_chars``, as in scripts without spaces, are split into several
    words. Only counts are shuffled, never the texts.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    byte_budget = min(dictionary_bytes, MODEL_BYTES // max(len(doc_counts), 1))

    words = labelled.select(
        "lang", F.explode(_extract_distinct_words(max_word_chars)).alias("word")
    )
    top_words = _select_top_words(
        materialize_to_parquet(words.groupBy("lang", "word").count()), byte_budget
    )
    # Put the most frequent words last, where their match offsets take the fewest bits.
    content = F.array_join(F.sort_array(F.collect_list("rank"))["word"], " ")
    rows = top_words.groupBy("lang").agg(content.alias("words")).collect()
    rows.sort(key=lambda row: (-doc_counts[row.lang], row.lang))
    return LanguageModel(
        {row.lang: _normalize_text(row.words)[-byte_budget:] for row in rows}
    )


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=1 << 16,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compute_compressed_sizes(
    text: str, compressors: Sequence[zstandard.ZstdCompressor]
) -> list[int]:
    data = _normalize_text(text)
    blocks = [
        data[start : start + _BLOCK_BYTES] + _PADDING
        for start in range(0, len(data), _BLOCK_BYTES)
    ]
    return [
        sum(len(compressor.compress(block)) for block in blocks)
        for compressor in compressors
    ]


def predict_language(
    spark: SparkSession, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> Column:
    """Predict the language of ``text`` as a struct of ``lang_pred``, ``score`` and ``rejected``.

    The score is the margin: the best dictionary's relative size reduction over the runner-up.
    Texts scoring below ``min_margin`` are rejected but still get a prediction. Ties go to the more
    frequent language, and a single-language model is compared against an empty dictionary. If the
    text has no letters or the model has no languages, the result is ``und`` and rejected.
    """
    dictionaries_bc = spark.sparkContext.broadcast(model.dictionaries)

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages = list(dictionaries_bc.value)
        dictionaries = [*dictionaries_bc.value.values(), b""][: max(len(languages), 2)]
        compressors = [_make_compressor(content) for content in dictionaries]

        def predict_text(text: str) -> tuple[str, float, bool]:
            if not languages or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, True
            sizes = _compute_compressed_sizes(text, compressors)
            best_index = sizes.index(min(sizes[: len(languages)]))
            margin = max(0.0, 1 - sizes.pop(best_index) / min(sizes))
            return languages[best_index], margin, margin < min_margin

        return pa.array(
            (predict_text(text.as_py()) for text in texts), _PREDICTION_TYPE
        )

    result_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    return make_arrow_udf(spark, predict_batch, result_type)(sanitize_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return each document's ``doc_id`` with the fields from :func:`predict_language`.

    Null or empty texts are labelled ``und``, and long texts are not truncated. Rows are classified
    independently, including duplicates and rows with null ids. Empty input gives empty output.
    Other columns are ignored, and no shuffle is needed.
    """
    prediction = predict_language(docs.sparkSession, model, min_margin)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out documents rejected by :func:`predict_language`, preserving all columns."""
    return docs.filter(
        ~predict_language(docs.sparkSession, model, min_margin)["rejected"]
    )
