"""Resolve CLI option values to folders, tables, lookups, databases and topics."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from importlib import import_module
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators.cleaning import clean
from loanlake.operators.lookups import Lookups
from loanlake.schema import LEGACY_NAMES, STATEMENT_SCHEMA
from loanlake.session import start_session
from loanlake.sources.catalog import scan_statements
from loanlake.sources.csv_files import read_country_list
from loanlake.sources.databases import Database
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet
from loanlake.sources.stored_tables import StoredTable
from loanlake.sources.text_files import read_dictionary
from loanlake.sources.topics import FolderTopic, KafkaTopic, Topic


def read_options(path: str | None) -> dict[str, str]:
    """Read options from a local JSON file, which keeps secrets off the command line."""
    options = json.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    return {key: str(value) for key, value in options.items()}


def make_dynamodb_client_factory(options_path: str | None) -> Callable[[], object]:
    """Return a DynamoDB client factory configured from a JSON options file."""
    return partial(
        import_module("boto3").client, "dynamodb", **read_options(options_path)
    )


@dataclass
class Inputs:
    """A command's Spark session, with helpers that resolve its options to sources and sinks."""

    storage_options: str | None = None

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, started on first use."""
        return start_session()

    def folder(self, path: str) -> Folder:
        """Return the folder at ``path``, configured with the storage options."""
        return Folder(self.spark, path, read_options(self.storage_options))

    def rows(self, source: str) -> DataFrame:
        """Read raw statements from a catalog table, or from a path if ``source`` contains '/'."""
        if "/" not in source:
            return scan_statements(self.spark, source)
        folder = self.folder(source)
        is_stored_table = StoredTable.exists(folder)
        df = (
            StoredTable.open(folder).read()
            if is_stored_table
            else folder.reader().parquet(source)
        )
        return df.withColumnsRenamed(LEGACY_NAMES).select(STATEMENT_SCHEMA.names)

    def table(self, source: str) -> str:
        """Return a table name for ``source``, registering a temporary view if it is a path."""
        if "/" not in source:
            return source
        view_name = f"statements_{uuid4().hex}"
        self.rows(source).createTempView(view_name)
        return view_name

    def lookups(
        self, countries_path: str | None, dictionary_path: str | None
    ) -> Lookups:
        """Load the country and translation lookup tables from CSV. Both are optional."""
        return Lookups(
            read_country_list(self.folder(countries_path)) if countries_path else None,
            (
                materialize_to_parquet(read_dictionary(self.folder(dictionary_path)))
                if dictionary_path
                else None
            ),
        )

    def cleaned(
        self, source: str, countries_path: str | None, dictionary_path: str | None
    ) -> DataFrame:
        """Read statements with :meth:`rows` and clean them."""
        return clean(self.rows(source), self.lookups(countries_path, dictionary_path))

    def database(
        self, url: str, options_path: str | None, max_connections: int
    ) -> Database:
        """Return a JDBC database configured from a JSON options file."""
        return Database(self.spark, url, read_options(options_path), max_connections)

    def topic(
        self, topic: str, bootstrap_servers: str | None, options_path: str | None
    ) -> Topic:
        """Return a Kafka topic if bootstrap servers are given, otherwise a folder-backed topic."""
        if bootstrap_servers is None:
            return FolderTopic(self.folder(topic))
        return KafkaTopic(
            self.spark, bootstrap_servers, topic, read_options(options_path)
        )
