"""Register, read and bucket tables in the Spark catalog."""

import json
import re
from collections.abc import Mapping
from dataclasses import replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlake.functions.parsing import DUMP_FORMAT
from loanlake.schema import LEGACY_NAMES, PERIOD, STATEMENT_SCHEMA
from loanlake.sources.folders import Folder


def validate_table_name(name: str) -> str:
    """Check that an optionally qualified table name is safe to embed in SQL, and return it."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


def register_table(
    name: str,
    location: Folder,
    schema: StructType = STATEMENT_SCHEMA,
    source: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Register an external table. If it already exists, refresh it to pick up new files."""
    catalog = location.spark.catalog
    if catalog.tableExists(name):
        catalog.refreshTable(name)
        return
    try:
        catalog.createTable(
            name, location.absolute_path, source, schema, **(options or {})
        )
    except AnalysisException as error:
        # A concurrent job may have created the table since the existence check.
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise


def register_partitioned_table(
    name: str,
    location: Folder,
    schema: StructType,
    source: str,
    partition_by: str | None,
) -> None:
    """Register an external table like :func:`register_table`, with an optional partition column.

    Raises ``ValueError`` if the table already exists with a different location.
    """
    sql = location.spark.sql
    path = location.absolute_path
    partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    sql(
        f"CREATE TABLE IF NOT EXISTS {validate_table_name(name)} ({schema.toNullable().toDDL()}) "
        f"USING {validate_table_name(source)} {partition_clause} LOCATION {path!r}"
    )
    catalog_path = json.loads(sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]).get(
        "location", "/"
    )
    if unquote(replace(location, path=catalog_path).absolute_path) != unquote(path):
        raise ValueError(f"the catalog's {name} is not the table at {path}")
    sql(
        f"REPAIR TABLE {name} SYNC PARTITIONS"
        if partition_by
        else f"REFRESH TABLE {name}"
    )


def declare_dump(
    name: str, location: Folder, schema: StructType = STATEMENT_SCHEMA
) -> None:
    """Register a typed view over the unquoted, tab-delimited files of a database dump.

    Every line becomes a row: missing fields and unparseable values are null, and extra fields are
    ignored. Spark's CSV source can't do that, since it skips blank lines and reads empty strings
    as null. Instead, the external table ``<name>_lines`` holds the raw lines, and ``name`` is a
    typed view over it. Registering both is idempotent.
    """
    lines_table = f"{validate_table_name(name)}_lines"
    register_table(
        lines_table,
        location,
        StructType().add("line", "string"),
        "text",
        {"lineSep": "\n"},
    )
    location.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {', '.join(DUMP_FORMAT.columns(schema))} "
        rf"FROM (SELECT split(line, '\t') AS fields FROM {lines_table})"
    )


def scan_statements(spark: SparkSession, name: str) -> DataFrame:
    """Read a statement table from the catalog, renaming legacy columns.

    A table partitioned by period has that column last and may have metadata columns. For such a
    table, only the statement columns are selected, in statement order.
    """
    df = spark.table(name).withColumnsRenamed(LEGACY_NAMES)
    is_partitioned = df.columns[-1] == PERIOD and set(STATEMENT_SCHEMA.names) <= set(
        df.columns
    )
    return df.select(STATEMENT_SCHEMA.names) if is_partitioned else df


def save_bucketed(
    df: DataFrame,
    name: str,
    location: Folder,
    num_buckets: int,
    by: str,
    sort_by: str | None = None,
) -> DataFrame:
    """Save the DataFrame as a new bucketed Parquet table, and return that table.

    Each task writes one file per bucket present in its partition.
    """
    writer = location.writer(df).bucketBy(num_buckets, by)
    if sort_by is not None:
        writer = writer.sortBy(sort_by)
    writer.saveAsTable(name, format="parquet", path=location.absolute_path)
    return location.spark.table(name)
