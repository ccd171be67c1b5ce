"""Conversion of statements to other file formats and codecs, mergeable tables, and buckets."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.statements import statements
from loanlake.schema import LOAN, PERIOD, STATEMENT_KEY
from loanlake.session import run_concurrently
from loanlake.sources.catalog import save_bucketed
from loanlake.sources.datasets import (
    dataset_name,
    read_dataset,
    read_foreign_dataset,
    write_dataset,
)
from loanlake.sources.folders import Folder
from loanlake.sources.stored_tables import StoredTable

DEFAULT_FORMATS = [
    ("parquet", "snappy"),
    ("parquet", "gzip"),
    ("orc", "snappy"),
    ("orc", "zlib"),
    ("csv", "gzip"),
    ("json", "gzip"),
]
_CONVERTED = "converted"


def write_formats(
    rows: DataFrame, root: Folder, formats: Sequence[tuple[str, str]] = DEFAULT_FORMATS
) -> list[Folder]:
    """Write one dataset per (format, codec) pair, overwriting existing copies.

    An unsupported pair fails the job before anything is written. The remaining datasets are copied
    from the first, so the input is computed only once.
    """
    for pair in formats:
        dataset_name(*pair)
    first_dataset = write_dataset(rows, root, *formats[0])
    stored_df = read_dataset(first_dataset, rows.schema)
    copy_tasks = (
        partial(write_dataset, stored_df, root, *pair) for pair in formats[1:]
    )
    return [first_dataset, *run_concurrently(root.spark, copy_tasks)]


def convert_datasets(
    source_root: Folder,
    target_root: Folder,
    read: Callable[[Folder], DataFrame] = read_foreign_dataset,
) -> dict[str, StoredTable]:
    """Convert each dataset to a stored table of the same name, skipping those already converted."""

    def convert(dataset: Folder) -> StoredTable:
        folder = target_root / dataset.name
        if StoredTable.exists(folder) and (table := StoredTable.open(folder)).has(
            _CONVERTED
        ):
            return table
        df = read(dataset)
        has_period = (PERIOD, "date") in df.dtypes
        table = StoredTable.create(folder, df.schema, PERIOD if has_period else None)
        table.append(df, _CONVERTED)
        return table

    datasets = source_root.children()
    tables = run_concurrently(
        target_root.spark, (partial(convert, dataset) for dataset in datasets)
    )
    return dict(zip((dataset.name for dataset in datasets), tables))


def bucket_by_row_id(
    rows: DataFrame, table: str, folder: Folder, buckets: int = 50
) -> DataFrame:
    """Add a unique ``row_id`` and save the rows in evenly sized buckets, sorted by country.

    A shuffle would assign each bucket to a single task, regardless of size. Instead, each task
    sorts its own input split and writes one file per bucket. With no shuffle between ID generation
    and the write, task retries can't produce duplicate IDs either.
    """
    with_id_df = rows.select(F.monotonically_increasing_id().alias("row_id"), "*")
    return save_bucketed(
        with_id_df, table, folder, buckets, by="row_id", sort_by="country"
    )


def bucket_by_country(
    rows: DataFrame, table: str, folder: Folder, buckets: int = 4
) -> DataFrame:
    """Save the rows bucketed by country to enable bucket pruning on country filters."""
    return save_bucketed(rows, table, folder, buckets, by="country")


def bucket_by_loan(
    rows: DataFrame, table: str, folder: Folder, buckets: int = 256
) -> DataFrame:
    """Deduplicate raw rows to one statement per loan and period, and save them bucketed by loan.

    Most analyses start with this deduplication, which is their only large shuffle. The saved table
    gives the same results without it. Buckets are evenly sized because a loan has at most one
    statement per period. The bucket count also caps read parallelism, so allow about one per GB.
    """
    value_cols = [name for name in rows.columns if name not in STATEMENT_KEY]
    deduplicated_df = (
        statements(rows, *value_cols).select(rows.columns).repartition(buckets, LOAN)
    )
    return save_bucketed(deduplicated_df, table, folder, buckets, by=LOAN, sort_by=LOAN)
