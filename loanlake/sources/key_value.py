"""Key-value table that stores the latest statement for each loan as an item."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanlake.functions.items import ITEM_TYPE, fields_from_item
from loanlake.functions.parsing import EXPORT_FORMAT
from loanlake.schema import CLEANED_SCHEMA, LINE_KEY, LINE_SCHEMA, LOAN, PERIOD
from loanlake.sources.folders import Folder
from loanlake.sources.scratch import materialize_to_parquet
from loanlake.sources.stored_tables import KeyedTable

# Item versions are ordered by period, then by source file and line number.
VERSION_COLUMNS = [PERIOD, *LINE_KEY]

ITEM_TABLE_SCHEMA = StructType(
    [
        CLEANED_SCHEMA[LOAN],
        CLEANED_SCHEMA[PERIOD],
        LINE_SCHEMA["file_name"],
        LINE_SCHEMA["line_no"],
        StructField("item", ITEM_TYPE),
    ]
)


@dataclass(frozen=True)
class ItemTable:
    """Items keyed by loan number, each stored with its version."""

    items: KeyedTable

    @classmethod
    def at(cls, folder: Folder) -> ItemTable:
        """Open the table in the folder, creating it if it does not exist."""
        return cls(KeyedTable.at(folder, ITEM_TABLE_SCHEMA, [LOAN]))

    def read(self) -> DataFrame:
        """Return the stored items, one row per loan."""
        return self.items.read()

    def statements(self) -> DataFrame:
        """Return the items as typed, cleaned columns. Missing attributes become null."""
        records = self.read().select(fields_from_item().alias("fields"))
        return records.selectExpr(*EXPORT_FORMAT.columns(CLEANED_SCHEMA))

    def put_newer(self, incoming_df: DataFrame, label: str | None = None) -> None:
        """Upsert the incoming items (one per loan) that are newer than the stored version.

        The operation is idempotent, and items can arrive in any order.
        """
        if label is not None and self.items.table.has(label):
            return
        if self.items.table.is_new():
            self.items.put(incoming_df, label)
            return
        incoming_df = materialize_to_parquet(incoming_df)
        stored_df = self.items.read(keys=incoming_df).select(
            F.col(LOAN).alias("stored_loan"),
            F.struct(*VERSION_COLUMNS).alias("stored_version"),
        )
        same_loan = F.col(LOAN) == F.col("stored_loan")
        is_stale = F.struct(*VERSION_COLUMNS) <= F.col("stored_version")
        self.items.put(
            incoming_df.join(stored_df, same_loan & is_stale, "left_anti"), label
        )


def send_items(
    items: DataFrame,
    table_name: str,
    client_factory: Callable[[], object],
    batch_size: int = 25,
    max_attempts: int = 8,
    initial_backoff: float = 0.05,
    in_order_of: str | None = None,
) -> None:
    """Write :class:`ItemTable` rows to a service with a DynamoDB-compatible batch API.

    ``client_factory`` is called once per task, e.g. ``lambda: boto3.client("dynamodb")``. Task
    retries are safe because they resend the same items. Unprocessed items are retried with
    exponential backoff, and the job fails if any remain after ``max_attempts``.

    Expects one item per loan, unless ``in_order_of`` names a per-loan sequence column. In that
    case, each item is sent only after the service has accepted the loan's previous item.
    """

    def send_batch(client, items: list[dict]) -> None:
        pending = {table_name: [{"PutRequest": {"Item": item}} for item in items]}
        for attempt in range(max_attempts):
            pending = client.batch_write_item(RequestItems=pending).get(
                "UnprocessedItems"
            )
            if not pending:
                return
            time.sleep(initial_backoff * 2**attempt)
        raise RuntimeError(
            f"{table_name} still refused items after {max_attempts} attempts"
        )

    def send_partition(rows: Iterator[Row]) -> None:
        client = client_factory()
        for _, group in groupby(rows, key=lambda row: row.turn):
            while batch := [row.item for row in islice(group, batch_size)]:
                send_batch(client, batch)

    if in_order_of is None:
        sequenced_df = items.withColumn("turn", F.lit(1))
    else:
        sorted_df = items.repartition(LOAN).sortWithinPartitions(in_order_of)
        sequenced_df = sorted_df.withColumn("turn", F.col(in_order_of))
    sequenced_df.select("turn", "item").foreachPartition(send_partition)
