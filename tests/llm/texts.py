"""Small corpora in synthetic languages, and edge-case rows that every operator must handle."""

import os
import random
from collections.abc import Iterable
from functools import cache
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from loanlake.llm.corpus import SCHEMAS
from loanlake.llm.word_bpe import DEFAULT_TOKENIZER
from tests.comparing import assert_same_rows
from tests.rows import make_dataframe

SYLLABLES = {
    "aa": "ta ri mo ne sa lu ki po an el".split(),
    "bb": "sch ung ach ß ör ein ber tz üg pf".split(),
    "cc": "жи ва ло ст ру ни ко ше да мя".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *"key slot bucket page link score rank row chunk entry map lines draw count number".split(),
    *"fingerprint component_id kept keep_id text_hash shard item_id quality n_bytes size".split(),
    *"piece length ids offset sequence_id spans rejected verdict address payload head".split(),
    "dotted.name",
]


@cache
def _build_vocabulary(language: str) -> tuple[list[str], list[float]]:
    rng = random.Random(language)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(3000)
    ]
    return words, list(accumulate(1 / rank for rank in range(1, len(words) + 1)))


def prose(seed: object, words: int = 80, language: str = "aa") -> str:
    """Generate text with Zipf-distributed words, deterministically for a given seed."""
    vocabulary, cum_weights = _build_vocabulary(language)
    return " ".join(
        random.Random(str(seed)).choices(vocabulary, cum_weights=cum_weights, k=words)
    )


LONG_TEXT = prose("long", 330_000)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, prose("repeated")),
    (4, prose("repeated")),
    (5, prose("repeated")),
    (None, prose("no id")),
    (-6, LONG_TEXT),
]


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the named corpus table's schema, setting omitted columns to null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return make_dataframe(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def documents(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    """Build documents from (id, text, ...) tuples, with extra columns to expose name collisions."""
    return table(spark, "documents", rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read the named Parquet table in ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of the named public tokenizer."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def library_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    """Return the reference token IDs for ``text`` from the ``tokenizers`` library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns and rows match DuckDB's result for ``sql`` on the corpus tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
