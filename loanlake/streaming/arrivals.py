"""Streams over arriving files: exports into the item table, and statements into the history."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanlake.jobs.ingest import QUARANTINE
from loanlake.jobs.items import get_latest_items
from loanlake.operators.cleaning import clean
from loanlake.operators.lines import REJECTED_LINES, rejected_exports
from loanlake.operators.lookups import Lookups, current_translations
from loanlake.operators.merging import anti_join_by_keys
from loanlake.schema import CLEANED_SCHEMA, PERIOD
from loanlake.sources.folders import Folder
from loanlake.sources.key_value import ItemTable
from loanlake.sources.stored_tables import StoredTable
from loanlake.sources.text_files import as_csv_lines, stream_text
from loanlake.streaming.batches import for_each_batch


def _upsert_item_stream(
    stream: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame],
    folder: Folder,
    every: str | None,
) -> ItemTable:
    items = ItemTable.at(folder / "items")
    quarantine = StoredTable.create(folder / QUARANTINE, REJECTED_LINES)

    def load(batch: DataFrame, label: str) -> None:
        lines = to_lines(batch)
        items.put_newer(get_latest_items(lines), label)
        quarantine.append(rejected_exports(lines), label)

    for_each_batch(stream, load, folder / "checkpoint", every)
    return items


def export_lines_to_items(
    lines: DataFrame, folder: Folder, every: str | None = None
) -> ItemTable:
    """Keep the item table up to date from a stream of export lines, quarantining rejected ones.

    A late file with an older period never replaces a newer item.
    """
    return _upsert_item_stream(lines, lambda batch: batch, folder, every)


def export_files_to_items(
    inbox: Folder, folder: Folder, every: str | None = None
) -> ItemTable:
    """As :func:`export_lines_to_items`, for the CSV files that are dropped in a folder."""
    return _upsert_item_stream(
        stream_text(inbox),
        partial(as_csv_lines, width=len(CLEANED_SCHEMA)),
        folder,
        every,
    )


def clean_and_merge(
    statements: DataFrame,
    lookups: Lookups,
    history: StoredTable,
    folder: Folder,
    every: str | None = None,
) -> DataFrame:
    """Clean raw statements as they arrive, and append those of new periods to the history.

    A period is new if the history lacked it when the stream first started. That is noted once, so
    a period that comes in over many batches or across a restart is inserted whole. Returns the
    history's rows of the new periods.
    """
    history.finish_change()
    known = StoredTable.create(
        folder / "known_periods", StructType([CLEANED_SCHEMA[PERIOD]])
    )
    known.append(history.read().select(PERIOD).distinct(), "start")

    def merge(batch: DataFrame, label: str) -> None:
        history.append(
            anti_join_by_keys(clean(batch, lookups), known.read(), [PERIOD]), label
        )

    # Every batch's plan holds the same reduction of the dictionary, and so finds it in the cache.
    with ExitStack() as stack:
        if lookups.translations is not None:
            stack.callback(
                current_translations(lookups.translations).persist().unpersist
            )
        for_each_batch(statements, merge, folder / "checkpoint", every)
    return anti_join_by_keys(history.read(), known.read(), [PERIOD])
