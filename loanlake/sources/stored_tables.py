"""Mutable tables stored as plain directories of Parquet or ORC files::

    history/end_of_period=2020-06-30/part-....parquet
    history/end_of_period=2020-07-31/part-....parquet

Any reader can load the current data by path or by catalog name. Each change is first written in
full to a hidden staging directory. It is committed by renaming its partitions into place and moving
the replaced ones to a hidden directory. If a job stops mid-commit, the next job completes it.

By default, rows are rebalanced by partition before writing, which produces fewer files at the cost
of a full shuffle. Bulk writes disable ``regroup`` and produce one file per task per partition.

A labelled change is applied only once, which makes job and stream reruns idempotent.
Tables support a single writer at a time and require storage with atomic directory renames.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from loanlake.sources.catalog import register_partitioned_table
from loanlake.sources.folders import Folder, validate_label
from loanlake.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

FIRST_BUCKETS = 16
BUCKET_BYTES = 128 << 20

_WRITE_OPTIONS = {"parquet": {"compression": "zstd"}}
_BUCKET = "bucket"
_LAYOUT = "_layout.json"
_STAGED = "_staged"
_APPLIED = "_applied"


def _checked_cast_sql(name: str, source_type: str | None, target_type: str) -> str:
    """Build a SQL cast that yields null for a missing column and raises on a lossy conversion."""
    if source_type in (None, "void"):
        return f"cast(NULL AS {target_type}) AS `{name}`"
    if source_type == target_type:
        return f"`{name}`"
    cast_sql = f"try_cast(`{name}` AS {target_type})"
    round_trip_checks = (
        f"try_cast({x} AS {source_type}) <=> `{name}`"
        for x in (cast_sql, f"string({cast_sql})")
    )
    error_sql = f"raise_error(concat(string(`{name}`), ' would change if stored as {target_type}'))"
    return f"if({' OR '.join(round_trip_checks)}, {cast_sql}, {error_sql}) AS `{name}`"


@dataclass(frozen=True)
class StoredTable:
    """A file-based table with an optional partition column and an optional catalog ``name``."""

    folder: Folder
    schema: StructType
    partition_by: str | None = None
    file_format: str = "parquet"
    name: str | None = None

    @classmethod
    def create(
        cls,
        folder: Folder,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        name: str | None = None,
    ) -> StoredTable:
        """Create an empty table, or open the existing one if its schema, format and name match."""
        layout = {
            "partition_by": partition_by,
            "file_format": file_format,
            "name": name,
        }
        layout_json = json.dumps({"schema": schema.jsonValue(), **layout})
        (folder / _LAYOUT).fill(lambda temp_file: temp_file.write_text(layout_json))
        table = cls.open(folder)
        if table.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{folder.path} has other columns: {table.schema.simpleString()}"
            )
        if table.file_format != file_format or name not in (None, table.name):
            raise ValueError(
                f"{folder.path} is a {table.file_format} table named {table.name}"
            )
        table.finish_change()
        table._update_catalog()
        return table

    @classmethod
    def open(cls, folder: Folder) -> StoredTable:
        """Open an existing table by its path."""
        if not cls.exists(folder):
            raise FileNotFoundError(f"there is no stored table at {folder.path}")
        layout = json.loads((folder / _LAYOUT).read_text())
        return cls(folder, StructType.fromJson(layout.pop("schema")), **layout)

    @staticmethod
    def exists(folder: Folder) -> bool:
        """Return True if the folder contains a stored table."""
        return (folder / _LAYOUT).exists()

    def read(self) -> DataFrame:
        """Read the current rows. Materialize any derived results before overwriting the data."""
        if (self.folder / _STAGED).exists():
            raise RuntimeError(
                f"{self.folder.path} is in the middle of a change; finish it first"
            )
        df = self.folder.reader().load(self.folder.path, self.file_format, self.schema)
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names))

    def has(self, label: str) -> bool:
        """Return True if the change with this label has been committed."""
        return (self.folder / _APPLIED / validate_label(label)).exists()

    def is_new(self) -> bool:
        """Return True if the table has never been written to."""
        return not (self.folder / _APPLIED).exists()

    def changes(self) -> int:
        """Return the number of committed changes."""
        return len((self.folder / _APPLIED).children("*"))

    def append(
        self, df: DataFrame, label: str | None = None, regroup: bool = True
    ) -> None:
        """Append the rows, filling missing columns with null."""
        self._change(df, label, regroup, lambda new_dir: [])

    def replace(
        self, df: DataFrame, label: str | None = None, regroup: bool = True
    ) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        self._change(df, label, regroup, lambda new_dir: self.folder.children())

    def replace_partitions(
        self, df: DataFrame, label: str | None = None, regroup: bool = True
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if self.partition_by is None:
            raise ValueError(f"{self.folder.path} is not partitioned")
        self._change(
            df,
            label,
            regroup,
            lambda new_dir: [self.folder / part.name for part in new_dir.children()],
        )

    def _change(
        self,
        df: DataFrame,
        label: str | None,
        regroup: bool,
        get_replaced_paths: Callable[[Folder], list[Folder]],
    ) -> None:
        self.finish_change()
        if label is not None and self.has(label):
            log.info("%s already has the change %s", self.folder.path, label)
            return
        source_types = dict(df.dtypes)
        df = df.selectExpr(
            *(
                _checked_cast_sql(
                    f.name, source_types.get(f.name), f.dataType.simpleString()
                )
                for f in self.schema
            )
        )
        if regroup and self.partition_by is not None:
            # Rebalancing coalesces small partitions into few files and splits skewed ones.
            df = df.hint("rebalance", self.partition_by)

        def stage_change(temp_dir: Folder) -> None:
            new_dir = temp_dir / "new"
            writer = new_dir.writer(df).options(
                **_WRITE_OPTIONS.get(self.file_format, {})
            )
            writer.save(new_dir.path, self.file_format, partitionBy=self.partition_by)
            replaced_names = [
                path.name for path in get_replaced_paths(new_dir) if path.exists()
            ]
            (temp_dir / "change.json").write_text(
                json.dumps([label or uuid4().hex, replaced_names])
            )

        (self.folder / _STAGED).fill(stage_change)
        self.finish_change()

    def finish_change(self) -> None:
        """Commit the staged change, if there is one. Every step is idempotent."""
        staging_dir = self.folder / _STAGED
        if not staging_dir.exists():
            return
        label, replaced_names = json.loads((staging_dir / "change.json").read_text())
        new_paths = {part.name: part for part in (staging_dir / "new").children()}
        for name in dict.fromkeys([*replaced_names, *new_paths]):
            if name in replaced_names and not (staging_dir / "old" / name).exists():
                (self.folder / name).move_to(staging_dir / "old" / name)
            if name in new_paths:
                new_paths[name].move_to(self.folder / name)
        self._update_catalog()
        staging_dir.move_to(self.folder / _APPLIED / label)

    def _update_catalog(self) -> None:
        if self.name is not None:
            layout = self.schema, self.file_format, self.partition_by
            register_partitioned_table(self.name, self.folder, *layout)


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one row per key, hash-partitioned into buckets.

    Lookups and upserts touch only the buckets of their keys. When buckets exceed ``BUCKET_BYTES``,
    the table is rehashed into more buckets, so the cost per key stays bounded as the table grows.
    The n buckets are numbered from n, a power of two, so n can be derived from any bucket ID.
    """

    table: StoredTable
    key: list[str]

    @classmethod
    def at(cls, folder: Folder, schema: StructType, key: Sequence[str]) -> KeyedTable:
        """Open the table in the folder, creating it if needed. Key columns must be non-null."""
        bucketed_schema = StructType([*schema, StructField(_BUCKET, IntegerType())])
        return cls(StoredTable.create(folder, bucketed_schema, _BUCKET), list(key))

    def _buckets(self) -> int:
        sample_dir = self.table.folder.first_child()
        bucket_id = (
            FIRST_BUCKETS
            if sample_dir is None
            else int(sample_dir.name.partition("=")[2])
        )
        return 1 << (bucket_id.bit_length() - 1)

    def _dealt(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return df.withColumn(
            _BUCKET, num_buckets + F.pmod(F.hash(*self.key), num_buckets)
        )

    def _around(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets that ``keys`` hash to."""
        stored_df = self.table.read()
        if not self.table.is_new():
            bucket_rows = (
                self._dealt(keys, self._buckets()).select(_BUCKET).distinct().collect()
            )
            bucket_ids_sql = ", ".join(["0", *(str(row[0]) for row in bucket_rows)])
            stored_df = stored_df.filter(f"{_BUCKET} IN ({bucket_ids_sql})")
        return stored_df.drop(_BUCKET)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose key occurs in ``keys``."""
        if keys is None:
            return self.table.read().drop(_BUCKET)
        stored_df = self._around(keys)
        return stored_df.join(keys.select(self.key), self.key, "left_semi").select(
            stored_df.columns
        )

    def put(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert the rows. ``df`` must have one row per key."""
        if not self.table.is_new():
            df = materialize_to_parquet(df)
            df = df.unionByName(self._around(df).join(df, self.key, "left_anti"))
        num_buckets = self._buckets()
        self.table.replace_partitions(self._dealt(df, num_buckets), label)
        sample_dir = self.table.folder.first_child()
        if sample_dir is not None and (
            size_ratio := sample_dir.data_bytes() // BUCKET_BYTES
        ):
            self.table.replace(
                self._dealt(self.read(), 2 * num_buckets << size_ratio.bit_length())
            )
