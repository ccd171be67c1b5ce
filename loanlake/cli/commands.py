"""CLI subcommands. Function parameters become options, and docstrings become help text."""

import inspect
from collections.abc import Callable, Sequence
from functools import partial

from loanlake.cli.inputs import Inputs, make_dynamodb_client_factory, read_options
from loanlake.functions.parsing import DELIVERY_FORMAT, ISO_DELIVERY_FORMAT
from loanlake.jobs import formats as format_jobs
from loanlake.jobs import history as history_jobs
from loanlake.jobs import imports, ingest, lookups, reporting, snapshots
from loanlake.jobs.catalog_history import HistoryInputs, maintain_history
from loanlake.jobs.items import load_export_lines
from loanlake.jobs.refresh import refresh_reports
from loanlake.jobs.release import release_complete_periods
from loanlake.jobs.star_schema import StarSchema
from loanlake.plans.index import all_queries
from loanlake.schema import CLEANED_SCHEMA, PERIOD, STATEMENT_SCHEMA, STATEMENT_KEY
from loanlake.sources import catalog, key_value
from loanlake.sources.csv_files import BULK_CODEC
from loanlake.sources.datasets import read_foreign_dataset
from loanlake.sources.exports import publish_export
from loanlake.sources.stored_tables import StoredTable
from loanlake.sources.text_files import read_csv_lines, read_lines
from loanlake.sources.warehouse import Connector, write_warehouse
from loanlake.streaming import arrivals, consumers, replay, status_tracker
from loanlake.streaming.item_changes import send_file_changes

COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand."""
    COMMANDS.append(function)
    return function


@command
def list_queries(_: Inputs) -> None:
    """List the built-in queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:33} {inspect.getdoc(query).splitlines()[0]}")


@command
def run_query(
    inputs: Inputs, query: str, data: str, output: str | None = None, rows: int = 10
) -> None:
    """Run a built-in query and show its first rows, or write the full result as Parquet."""
    queries = all_queries()
    if query not in queries:
        raise SystemExit(f"there is no query {query}; see list-queries")
    result_df = queries[query](inputs.spark, data)
    if output is None:
        result_df.show(rows)
    else:
        inputs.folder(output).writer(result_df).parquet(output)


@command
def load_statements(
    inputs: Inputs,
    files: str,
    output: str,
    history_name: str = "statement_history",
    latest_name: str = "latest_statements",
) -> None:
    """Load the lender's CSV files from the history and latest folders into typed tables."""
    lines = read_csv_lines(inputs.folder(files), len(STATEMENT_SCHEMA))
    table_names = {"history": history_name, "latest": latest_name}
    ingest.load_statement_files(lines, inputs.folder(output), table_names)


@command
def keep_history(
    inputs: Inputs,
    files: str,
    table: str,
    snapshot: str,
    output: str,
    history_name: str = "statement_history",
    latest_name: str = "latest_statements",
    rows: int = 10,
) -> None:
    """Load files into catalog tables, add statements, apply a snapshot, compact and report."""
    lines = read_csv_lines(inputs.folder(files), len(STATEMENT_SCHEMA))
    sources = HistoryInputs(lines, inputs.rows(table), inputs.rows(snapshot))
    maintain_history(sources, inputs.folder(output), history_name, latest_name).show(
        rows
    )


@command
def import_table(
    inputs: Inputs,
    url: str,
    source: str,
    split_by: str,
    output: str,
    name: str,
    increment: bool = False,
    connection: str | None = None,
    connections: int = 8,
) -> None:
    """Import statements from a database into a catalog table backed by tab-delimited files."""
    run_import = imports.import_increment if increment else imports.import_all
    target = imports.ImportTarget(inputs.folder(output), name)
    run_import(inputs.database(url, connection, connections), source, target, split_by)


@command
def declare_dump(inputs: Inputs, files: str, name: str) -> None:
    """Register a typed catalog table over the unquoted, tab-delimited files of a database dump."""
    catalog.declare_dump(name, inputs.folder(files))


@command
def recover_dump(inputs: Inputs, files: str, output: str) -> None:
    """Reassemble dump records that were split by embedded line breaks."""
    ingest.recover_broken_records(
        read_lines(inputs.folder(files)), inputs.folder(output)
    )


@command
def country_list(inputs: Inputs, table: str, output: str) -> None:
    """Write a lookup of the country codes and names in the statements, unless one exists."""
    lookups.derive_country_list(inputs.rows(table), inputs.folder(output))


@command
def worklist(inputs: Inputs, table: str, dictionary: str, output: str) -> None:
    """Export borrower names for translation."""
    translations = inputs.lookups(None, dictionary).translations
    lookups.export_worklist(inputs.rows(table), translations, inputs.folder(output))


@command
def report(
    inputs: Inputs,
    table: str,
    output: str,
    export_to: str,
    countries: str | None = None,
    dictionary: str | None = None,
    country: str = "India",
    compression: str = BULK_CODEC,
) -> None:
    """Clean the statements, write the nine reports, and publish the cleaned table."""
    reporting.run_portfolio_reports(
        inputs.table(table),
        inputs.lookups(countries, dictionary),
        inputs.folder(output),
        inputs.folder(export_to),
        country,
        compression,
    )


@command
def raw_report(inputs: Inputs, table: str, output: str, rows: int = 10) -> None:
    """Write four reports on the raw statements, and show the average repayment times."""
    reports = reporting.run_raw_reports(inputs.table(table), inputs.folder(output))
    reports["average_repayment"].orderBy("country").show(rows)


@command
def merge_snapshot(
    inputs: Inputs,
    table: str,
    files: str,
    delivery: str,
    datasets: str,
    output: str,
    export_to: str,
    countries: str | None = None,
    dictionary: str | None = None,
    with_items: bool = False,
    no_header: bool = False,
    iso_dates: bool = False,
    file_format: str = "parquet",
    compression: str = BULK_CODEC,
) -> None:
    """Clean a delivered snapshot, add its new periods to the history, and export the result."""
    run_merge = snapshots.snapshot_to_items if with_items else snapshots.merge_snapshot
    lines = read_csv_lines(inputs.folder(files), len(STATEMENT_SCHEMA))
    folders = map(inputs.folder, (datasets, output, export_to))
    run_merge(
        inputs.table(table),
        inputs.lookups(countries, dictionary),
        snapshots.SnapshotDelivery(
            delivery,
            lines,
            not no_header,
            ISO_DELIVERY_FORMAT if iso_dates else DELIVERY_FORMAT,
        ),
        snapshots.MergeFolders(*folders, file_format, compression),
    )


@command
def merge_headerless(
    inputs: Inputs,
    table: str,
    files: str,
    history: str,
    export_to: str,
    file_format: str = "parquet",
    countries: str | None = None,
    dictionary: str | None = None,
    compression: str = BULK_CODEC,
) -> None:
    """Merge headerless CSV files into a cleaned history of any format, and replace its export."""
    snapshots.merge_headerless(
        inputs.table(table),
        inputs.lookups(countries, dictionary),
        inputs.folder(files),
        inputs.folder(history),
        file_format,
        inputs.folder(export_to),
        compression,
    )


@command
def release(
    inputs: Inputs,
    table: str,
    snapshot: str,
    output: str,
    missing_percent: int = 10,
    rows: int = 10,
) -> None:
    """Release a snapshot's new periods for merging only if they pass the completeness check."""
    input_dfs = inputs.rows(table), inputs.rows(snapshot)
    release_complete_periods(*input_dfs, inputs.folder(output), missing_percent).show(
        rows
    )


@command
def refresh(
    inputs: Inputs,
    history: str,
    snapshot: str,
    output: str,
    country: str = "India",
    rows: int = 10,
) -> None:
    """Apply corrections to a history table, refresh its reports, and show the changed values."""
    table = StoredTable.open(inputs.folder(history))
    comparison_df = refresh_reports(
        table, inputs.folder(output), inputs.rows(snapshot), country
    )
    comparison_df.filter("NOT old_figure <=> new_figure").show(rows)


@command
def load_star(
    inputs: Inputs,
    table: str,
    output: str,
    load_no: int,
    countries: str | None = None,
    dictionary: str | None = None,
) -> None:
    """Load cleaned statements for new periods into the fact and dimension tables."""
    cleaned_df = inputs.cleaned(table, countries, dictionary)
    StarSchema.at(inputs.folder(output)).load_new_periods(cleaned_df, load_no)


@command
def backfill(inputs: Inputs, table: str, output: str) -> None:
    """Backfill a history table partitioned by period, resuming any interrupted run."""
    history_jobs.backfill(inputs.rows(table), inputs.folder(output))


@command
def insert_missing(
    inputs: Inputs, history: str, snapshot: str, by_loan: bool = False
) -> None:
    """Insert missing periods into a history table of raw statements."""
    table = StoredTable.open(inputs.folder(history))
    keys = STATEMENT_KEY if by_loan else [PERIOD]
    history_jobs.insert_missing(table, inputs.rows(snapshot), keys)


@command
def upsert(inputs: Inputs, history: str, snapshot: str, output: str) -> None:
    """Upsert statements into a history table. Rows with missing keys go to the output folder."""
    table = StoredTable.open(inputs.folder(history))
    history_jobs.upsert(table, inputs.rows(snapshot), inputs.folder(output))


@command
def compact(inputs: Inputs, table: str, output: str) -> None:
    """Deduplicate the statements by loan and period, and write the result."""
    folder = inputs.folder(output)
    history_jobs.compact(
        inputs.rows(table), folder / "statements", folder / ingest.QUARANTINE
    )


@command
def compact_in_place(inputs: Inputs, history: str, output: str) -> None:
    """Deduplicate a history table by loan and period. Rows with missing keys go to the output."""
    history_jobs.compact_in_place(
        StoredTable.open(inputs.folder(history)), inputs.folder(output)
    )


@command
def loan_book(inputs: Inputs, table: str, snapshot: str, output: str) -> None:
    """Store the latest statement for each loan."""
    history_jobs.refresh_loan_book(
        inputs.rows(table), inputs.rows(snapshot), inputs.folder(output)
    )


@command
def publish(
    inputs: Inputs,
    table: str,
    export_to: str,
    countries: str | None = None,
    dictionary: str | None = None,
    compression: str = BULK_CODEC,
) -> None:
    """Publish the cleaned statements as CSV, replacing the previous export."""
    cleaned_df = inputs.cleaned(table, countries, dictionary)
    publish_export(cleaned_df, inputs.folder(export_to), compression=compression)


@command
def warehouse(
    inputs: Inputs,
    table: str,
    name: str,
    url: str | None = None,
    connector: str | None = None,
    connection: str | None = None,
    connections: int = 8,
    countries: str | None = None,
    dictionary: str | None = None,
) -> None:
    """Write the cleaned statements to a new warehouse table."""
    if (url is None) == (connector is None):
        raise SystemExit("give either --url or --connector")
    if url is None:
        target = Connector(inputs.spark, connector, read_options(connection))
    else:
        target = inputs.database(url, connection, connections)
    write_warehouse(inputs.cleaned(table, countries, dictionary), target, name)


@command
def write_formats(
    inputs: Inputs,
    table: str,
    datasets: str,
    formats: Sequence[str] = (),
    countries: str | None = None,
    dictionary: str | None = None,
) -> None:
    """Write the cleaned statements using multiple file formats and compression codecs."""
    format_codecs = [
        spec.partition(":")[::2] for spec in formats
    ] or format_jobs.DEFAULT_FORMATS
    cleaned_df = inputs.cleaned(table, countries, dictionary)
    format_jobs.write_formats(cleaned_df, inputs.folder(datasets), format_codecs)


@command
def convert(
    inputs: Inputs, datasets: str, output: str, with_json: bool = False
) -> None:
    """Convert every dataset in a folder into a stored table."""
    read_dataset = partial(read_foreign_dataset, with_json=with_json)
    format_jobs.convert_datasets(
        inputs.folder(datasets), inputs.folder(output), read_dataset
    )


@command
def bucket(
    inputs: Inputs,
    table: str,
    by: str,
    name: str,
    output: str,
    buckets: int | None = None,
    countries: str | None = None,
    dictionary: str | None = None,
) -> None:
    """Save a catalog table bucketed by row ID (cleaned), country (raw) or loan (one per period)."""
    save_table = {
        "row-id": format_jobs.bucket_by_row_id,
        "country": format_jobs.bucket_by_country,
        "loan": format_jobs.bucket_by_loan,
    }[by]
    df = (
        inputs.cleaned(table, countries, dictionary)
        if by == "row-id"
        else inputs.rows(table)
    )
    save_table(
        df, name, inputs.folder(output), **({"buckets": buckets} if buckets else {})
    )


@command
def load_items(inputs: Inputs, files: str, output: str) -> None:
    """Load export files into the key-value table that holds each loan's latest statement."""
    load_export_lines(
        read_csv_lines(inputs.folder(files), len(CLEANED_SCHEMA)), inputs.folder(output)
    )


@command
def send_items(
    inputs: Inputs, items: str, name: str, connection: str | None = None
) -> None:
    """Copy a stored key-value table to DynamoDB. Requires boto3 on the executors."""
    item_table = key_value.ItemTable.at(inputs.folder(items))
    key_value.send_items(
        item_table.read(), name, make_dynamodb_client_factory(connection)
    )


@command
def send_changes(
    inputs: Inputs,
    files: str,
    name: str,
    output: str,
    connection: str | None = None,
    every: str | None = None,
) -> None:
    """Stream item changes from new export files to DynamoDB. Requires boto3 on the executors."""
    client_factory = make_dynamodb_client_factory(connection)
    send_file_changes(
        inputs.folder(files), inputs.folder(output), name, client_factory, every
    )


@command
def replay_topic(
    inputs: Inputs,
    table: str,
    topic: str,
    output: str,
    servers: str | None = None,
    connection: str | None = None,
    countries: str | None = None,
    dictionary: str | None = None,
) -> None:
    """Publish every cleaned statement to a topic, and consume it from the earliest offset."""
    replay.replay(
        inputs.table(table),
        inputs.lookups(countries, dictionary),
        inputs.topic(topic, servers, connection),
        inputs.folder(output),
    )


@command
def consume(
    inputs: Inputs,
    topic: str,
    into: str,
    output: str,
    servers: str | None = None,
    connection: str | None = None,
    every: str | None = None,
) -> None:
    """Consume the statement topic into a table, a log, running totals or loan statuses."""
    run_consumer = {
        "table": consumers.topic_to_table,
        "log": consumers.message_log,
        "region-totals": consumers.region_year_totals,
        "traffic": consumers.hourly_traffic,
        "statuses": status_tracker.track_statuses,
    }[into]
    run_consumer(
        inputs.topic(topic, servers, connection).subscribe(),
        inputs.folder(output),
        every,
    )


@command
def watch_exports(
    inputs: Inputs, files: str, output: str, every: str | None = None
) -> None:
    """Update the key-value table as export files arrive in a folder."""
    arrivals.export_files_to_items(inputs.folder(files), inputs.folder(output), every)


@command
def watch_statements(
    inputs: Inputs,
    files: str,
    history: str,
    output: str,
    countries: str | None = None,
    dictionary: str | None = None,
    every: str | None = None,
) -> None:
    """Clean Parquet statements as they arrive, and add new periods to a cleaned history table."""
    stream_df = (
        inputs.folder(files).stream_reader().schema(STATEMENT_SCHEMA).parquet(files)
    )
    table = StoredTable.open(inputs.folder(history))
    arrivals.clean_and_merge(
        stream_df,
        inputs.lookups(countries, dictionary),
        table,
        inputs.folder(output),
        every,
    )
