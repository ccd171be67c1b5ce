"""Read and write datasets: folders of files in one format, named ``df_<format>_<codec>``."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructType

from loanlake.schema import AMOUNT_COLUMNS, DURATION_COLUMNS
from loanlake.sources.csv_files import read_csv, read_written_csv, write_csv
from loanlake.sources.folders import Folder

# Compression codecs that Spark can both read and write for each format without native libraries.
_TEXT_CODECS = ("none", "bzip2", "deflate", "gzip", "lz4", "snappy")
CODECS = {
    "parquet": ("none", "gzip", "lz4", "snappy", "zstd"),
    "orc": ("none", "lz4", "snappy", "zlib", "zstd"),
    "csv": _TEXT_CODECS,
    "json": _TEXT_CODECS,
}


def dataset_name(file_format: str, codec: str) -> str:
    """Return the folder name for a format and codec. Raises ``ValueError`` if unsupported."""
    if codec not in CODECS.get(file_format, ()):
        raise ValueError(f"{file_format} files can't be compressed with {codec}")
    return f"df_{file_format}_{codec}"


def infer_format(dataset: Folder) -> str:
    """Infer the format from the folder name's second '_'-separated token, defaulting to CSV."""
    token = dataset.name.partition("_")[2].partition("_")[0]
    return token if token in CODECS else "csv"


def write_dataset(
    rows: DataFrame, root: Folder, file_format: str, codec: str
) -> Folder:
    """Write the rows as a dataset under ``root``, replacing any existing one of the same name."""

    def write(staging_dir: Folder) -> None:
        if file_format == "csv":
            write_csv(rows, staging_dir, compression=codec)
        else:
            staging_dir.writer(rows).save(
                staging_dir.path, format=file_format, compression=codec
            )

    dataset = root / dataset_name(file_format, codec)
    dataset.fill(write, supersede=True)
    return dataset


def read_dataset(dataset: Folder, text_schema: StructType | None = None) -> DataFrame:
    """Read a dataset written by :func:`write_dataset`.

    CSV and JSON use ``text_schema`` if given, and schema inference otherwise.
    """
    file_format = infer_format(dataset)
    if file_format == "csv":
        return read_written_csv(dataset, text_schema)
    schema = text_schema if file_format == "json" else None
    return dataset.reader().load(dataset.path, format=file_format, schema=schema)


def read_foreign_dataset(dataset: Folder, with_json: bool = False) -> DataFrame:
    """Read an external dataset as Parquet or ORC based on its name, or else as CSV with a header.

    JSON is recognized only if ``with_json`` is set. Integer types inferred from text are widened
    so that later rows fit: amounts, rates and durations to double, and the rest to bigint.
    """
    file_format = infer_format(dataset)
    if file_format in ("parquet", "orc"):
        return read_dataset(dataset)
    df = (
        read_dataset(dataset)
        if with_json and file_format == "json"
        else read_csv(dataset)
    )
    double_columns = {"interest_rate", *AMOUNT_COLUMNS, *DURATION_COLUMNS}
    int_columns = (
        column.name for column in df.schema if isinstance(column.dataType, IntegralType)
    )
    casts = {
        name: "double" if name.lower() in double_columns else "bigint"
        for name in int_columns
    }
    return df.withColumns(
        {name: df[f"`{name}`"].cast(data_type) for name, data_type in casts.items()}
    )
