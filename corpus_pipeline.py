"""Preprocessing pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the previous stage's output, and the data directory. All but the last
filter the documents and preserve their schema. Texts are never truncated, a null id is treated as a
regular id, and extra columns may have any names. Every stage returns an empty DataFrame for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlake.llm import decontamination, exact_dedup, language, queries, simhash
from loanlake.llm.corpus import read_corpus_table
from loanlake.sources.scratch import materialize_to_parquet


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language can't be identified, including null and empty ones.

    The model is trained on the input's ``lang`` labels. Unlabelled documents are still classified,
    but if there are no labels, all documents are dropped. Duplicate rows get the same result.
    """
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``, and rows that share their ids."""
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null or empty text yields only an EOS token."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to Parquet."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_to_parquet(stage(spark, df, sf_dir))
    return df
