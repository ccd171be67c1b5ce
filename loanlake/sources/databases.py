"""Parallel JDBC reads and writes for relational databases."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.schema import PERIOD
from loanlake.sources.catalog import validate_table_name
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet, create_scratch_folder

log = logging.getLogger(__name__)

# Indexed partition column added to tables created here. Its values are uniformly distributed
# regardless of the data, so parallel reads get evenly sized partitions. Blocks of consecutive rows
# share a value, so each reader only fetches the database pages for its own partition.
SLICE_COLUMN = "slice_no"
_NUM_SLICES = 1024
_RUN_BITS = 8
_DIALECTS_WITHOUT_INDEXES = ("bigquery", "redshift", "snowflake")
_TRIAL_CONF_PREFIX = "spark.loanlake.trial."
_MAX_WRITE_ATTEMPTS = 3


class TableExistsError(RuntimeError):
    """Raised when the target table already exists in the database."""


@dataclass(frozen=True)
class Database:
    """A JDBC client with a URL, options such as user and password, and a connection limit."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, folder: Folder) -> Database:
        """Return a Derby database embedded in the Spark process, for trial runs in local mode.

        It doesn't listen on a port, so executors in other processes can't connect to it.
        """
        scheme, _, path = folder.absolute_path.partition(":")
        if scheme != "file":
            raise ValueError(
                "an embedded database needs a folder on the local file system"
            )
        properties = folder.spark._jvm.System.getProperties()
        properties.putIfAbsent("derby.stream.error.file", f"{path}/derby.log")
        return cls(folder.spark, f"jdbc:derby:{path}/database;create=true")

    @property
    def _product(self) -> str:
        return self.url.split(":")[1]

    def _load(self, **options: object) -> DataFrame:
        # Without cursor fetch, MySQL ignores the fetch size and sends the whole result set at once.
        cursor_options = {"useCursorFetch": "true"} if self._product == "mysql" else {}
        read_options = {
            "fetchsize": 10_000,
            **cursor_options,
            **self.options,
            **options,
        }
        return self.spark.read.load(format="jdbc", url=self.url, **read_options)

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    @contextmanager
    def _statement(self) -> Iterator:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        if "driver" in self.options:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.options["driver"])
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection.createStatement()

    def has_table(self, table: str) -> bool:
        """Return True if the table can be queried. Connection errors propagate."""
        with self._statement() as statement:
            try:
                statement.execute(
                    f"SELECT 1 FROM {validate_table_name(table)} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def read(
        self, table: str, split_by: str = SLICE_COLUMN, after: date | None = None
    ) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on ``split_by``.

        ``split_by`` should be a uniformly distributed numeric or date column, ideally an indexed
        row ID. If ``after`` is set, a filter for later periods is pushed down to the database.
        """
        column_map = {
            name.lower(): name
            for name in self._load(dbtable=validate_table_name(table)).columns
        }
        if split_by.lower() not in column_map:
            raise ValueError(f"{table} has no column {split_by} to split the read by")
        split_col = self._quoted(column_map[split_by.lower()])
        source = table
        if after is not None:
            predicate = (
                f"{self._quoted(column_map[PERIOD])} > {{d '{after.isoformat()}'}}"
            )
            source = f"(SELECT * FROM {table} WHERE {predicate}) later_rows"
        bounds_query = (
            f"SELECT MIN({split_col}) AS low, MAX({split_col}) AS high FROM {source}"
        )
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        if lower_bound == upper_bound:
            return self._load(dbtable=source)
        return self._load(
            dbtable=source,
            partitionColumn=split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def create(self, df: DataFrame, table: str) -> None:
        """Write each row exactly once to a new table. Raises ``TableExistsError`` if it exists.

        Spark commits each task separately, so an aborted job leaves partial data, and a task
        retried after its commit writes duplicates. The rows therefore go to a staging table, which
        is renamed to the target only if its row count matches. Otherwise the write is retried.
        """
        if self.has_table(table):
            raise TableExistsError(f"the table {table} already exists")
        block_id = F.shiftright(F.monotonically_increasing_id(), _RUN_BITS)
        # JDBC writes report no observed metrics. Materialize to compute once and count cheaply.
        sliced_df = materialize_to_parquet(
            df.withColumn(SLICE_COLUMN, F.pmod(F.hash(block_id), _NUM_SLICES))
        )
        expected_count = sliced_df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            staging_table = f"{table}_draft_{uuid4().hex[:12]}"
            try:
                self._write(sliced_df, staging_table)
                if self._count(staging_table) == expected_count:
                    self._index(staging_table)
                    self._rename(staging_table, table)
                    return
                log.warning(
                    "%s doesn't hold the %d rows sent, and is dropped",
                    staging_table,
                    expected_count,
                )
            finally:
                if self.has_table(staging_table):
                    self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{table} received a wrong number of rows {_MAX_WRITE_ATTEMPTS} times"
        )

    def _write(self, df: DataFrame, table: str) -> None:
        options = {
            "batchsize": 5_000,
            "numPartitions": self.connections,
            **self.options,
        }
        df.write.save(format="jdbc", url=self.url, dbtable=table, **options)

    def _count(self, table: str) -> int:
        return int(
            self._load(query=f"SELECT COUNT(*) AS row_count FROM {table}").first()[0]
        )

    def _index(self, table: str) -> None:
        if self._product not in _DIALECTS_WITHOUT_INDEXES:
            index_name = f"slices_{uuid4().hex[:12]}"
            self._execute(
                f"CREATE INDEX {index_name} ON {table} ({self._quoted(SLICE_COLUMN)})"
            )

    def _rename(self, old_name: str, new_name: str) -> None:
        # These dialects move the table to the default schema unless the new name is qualified too.
        needs_qualified_name = self._product in ("mysql", "mariadb", "snowflake")
        target_name = new_name if needs_qualified_name else new_name.rpartition(".")[2]
        if self._product in ("derby", "db2"):
            self._execute(f"RENAME TABLE {old_name} TO {target_name}")
        else:
            self._execute(f"ALTER TABLE {old_name} RENAME TO {target_name}")

    def _execute(self, sql: str) -> None:
        with self._statement() as statement:
            statement.execute(sql)


def get_trial_database(spark: SparkSession) -> Database:
    """Return the database configured by the session's ``spark.loanlake.trial.*`` settings.

    Supported keys are ``url``, ``connections``, and ``option.NAME`` for any JDBC option such as
    ``user``. Defaults to a new embedded database if no URL is set.
    """
    conf = {
        key.removeprefix(_TRIAL_CONF_PREFIX): spark.conf.get(key)
        for key in spark.conf.getAll
        if key.startswith(_TRIAL_CONF_PREFIX)
    }
    options = {
        k.removeprefix("option."): v for k, v in conf.items() if k.startswith("option.")
    }
    url = (
        conf.get("url")
        or Database.embedded(create_scratch_folder(spark, "database")).url
    )
    return Database(
        spark, url, options, int(conf.get("connections", Database.connections))
    )
