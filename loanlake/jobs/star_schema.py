"""Star schema over the cleaned statements: a fact table and three dimensions for reporting."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from loanlake.operators.merging import anti_join_by_keys
from loanlake.operators.skew import join_lookup
from loanlake.schema import CLEANED_SCHEMA, PERIOD
from loanlake.session import run_concurrently
from loanlake.sources.folders import Folder
from loanlake.sources.stored_tables import StoredTable

# Natural key columns of each dimension. Key comparison is null-safe.
DIMENSIONS = {
    "place": ["region", "country_code", "country"],
    "borrower": ["country_code", "borrower"],
    "project": ["project_id", "project_name"],
}
_SURROGATE_KEY_FIELDS = {
    name: StructField(f"{name}_key", LongType()) for name in DIMENSIONS
}
_FACT_KEY_FIELDS = [
    StructField("load_no", IntegerType()),
    *_SURROGATE_KEY_FIELDS.values(),
]
_DIMENSION_COLUMNS = {column for columns in DIMENSIONS.values() for column in columns}
FACT_SCHEMA = StructType(
    [
        *_FACT_KEY_FIELDS,
        *(field for field in CLEANED_SCHEMA if field.name not in _DIMENSION_COLUMNS),
    ]
)


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its dimension tables, keyed by dimension name."""

    facts: StoredTable
    dimensions: dict[str, StoredTable]

    @classmethod
    def at(cls, folder: Folder) -> StarSchema:
        """Open the tables in ``folder``, creating any that do not exist."""
        dimensions = {}
        for name, columns in DIMENSIONS.items():
            schema = StructType(
                [
                    _SURROGATE_KEY_FIELDS[name],
                    *(CLEANED_SCHEMA[column] for column in columns),
                ]
            )
            dimensions[name] = StoredTable.create(folder / name, schema)
        return cls(
            StoredTable.create(folder / "facts", FACT_SCHEMA, PERIOD), dimensions
        )

    def _add_members(self, name: str, cleaned: DataFrame) -> None:
        dim_table = self.dimensions[name]
        key_column = _SURROGATE_KEY_FIELDS[name].name
        members_df = cleaned.select(DIMENSIONS[name]).distinct()
        next_key = 1
        if not dim_table.is_new():
            members_df = anti_join_by_keys(
                members_df, dim_table.read(), DIMENSIONS[name]
            )
            next_key += dim_table.read().agg(F.max(key_column)).first()[0] or 0
        dim_table.append(
            members_df.withColumn(
                key_column, next_key + F.monotonically_increasing_id()
            )
        )

    def load(self, cleaned: DataFrame, load_no: int) -> None:
        """Append one fact per row and any new dimension members. Existing rows are never updated.

        Dimensions are written before the facts that reference them, so surrogate keys stay stable
        if a load is interrupted. The load is skipped if ``load_no`` has already been loaded.
        """
        label = f"load-{load_no}"
        if self.facts.has(label):
            return
        dimension_tasks = (
            partial(self._add_members, name, cleaned) for name in DIMENSIONS
        )
        run_concurrently(cleaned.sparkSession, dimension_tasks)
        facts_df = cleaned.withColumn("load_no", F.lit(load_no))
        for name, columns in DIMENSIONS.items():
            natural_key = F.struct(*columns).alias("member")
            key_lookup_df = (
                self.dimensions[name]
                .read()
                .select(natural_key, _SURROGATE_KEY_FIELDS[name].name)
            )
            facts_df = join_lookup(
                facts_df.select("*", natural_key), key_lookup_df, ["member"]
            ).drop("member")
        self.facts.append(facts_df, label)

    def load_new_periods(self, cleaned: DataFrame, load_no: int) -> None:
        """Run :meth:`load` on the rows whose period is not yet in the fact table."""
        self.load(anti_join_by_keys(cleaned, self.facts.read(), [PERIOD]), load_no)

    def statements(self) -> DataFrame:
        """Return denormalized facts with their load number, surrogate keys and dimension values."""
        df = self.facts.read()
        for name, dim_table in self.dimensions.items():
            dim_columns = [
                column for column in DIMENSIONS[name] if column not in df.columns
            ]
            df = join_lookup(
                df,
                dim_table.read().select(f"{name}_key", *dim_columns),
                [f"{name}_key"],
            )
        return df.select(
            *(field.name for field in _FACT_KEY_FIELDS), *CLEANED_SCHEMA.names
        )
