"""CLI option definitions. An option has the same meaning in every subcommand that takes it."""

_TABLE_SOURCE_HELP = (
    "a catalog table, or the path of a stored table or of Parquet files"
)

OPTIONS = {
    "table": {"help": f"the raw statements: {_TABLE_SOURCE_HELP}"},
    "snapshot": {"help": f"the raw statements of a new delivery: {_TABLE_SOURCE_HELP}"},
    "history": {"metavar": "PATH", "help": "the stored history to change"},
    "files": {"metavar": "PATH", "help": "the input file, or a folder of them"},
    "output": {
        "metavar": "PATH",
        "help": "the folder for the results and the job's progress",
    },
    "datasets": {
        "metavar": "PATH",
        "help": "the folder of datasets, named df_<format>_...",
    },
    "export_to": {"metavar": "URI", "help": "where to publish the CSV export"},
    "compression": {
        "choices": ["gzip", "none"],
        "help": "of the export (default: %(default)s)",
    },
    "countries": {"metavar": "CSV", "help": "the list of country codes and names"},
    "dictionary": {
        "metavar": "CSV",
        "help": "the borrower names and their translations",
    },
    "country": {"help": "the country whose projects are ranked (default: %(default)s)"},
    "delivery": {
        "metavar": "NAME",
        "help": "a name for this delivery alone, such as 2020-08",
    },
    "with_items": {"action": "store_true", "help": "also update the key-value table"},
    "no_header": {
        "action": "store_true",
        "help": "the files start with a record, not with titles",
    },
    "iso_dates": {
        "action": "store_true",
        "help": "dates are yyyy-MM-dd, not month/day/year",
    },
    "with_json": {
        "action": "store_true",
        "help": "read datasets named df_json_... as JSON",
    },
    "file_format": {
        "metavar": "FORMAT",
        "help": "that of the history (default: %(default)s)",
    },
    "history_name": {
        "metavar": "NAME",
        "help": "for the catalog (default: %(default)s)",
    },
    "latest_name": {
        "metavar": "NAME",
        "help": "for the catalog (default: %(default)s)",
    },
    "missing_percent": {
        "type": int,
        "help": "of loans a period may lack (default: %(default)s)",
    },
    "load_no": {
        "type": int,
        "help": "a number for this load alone; a repeated one is skipped",
    },
    "by_loan": {"action": "store_true", "help": "also add late loans to known periods"},
    "by": {"choices": ["row-id", "country", "loan"], "help": "what to bucket on"},
    "buckets": {
        "type": int,
        "help": "how many (default: 50 by row id, 4 by country, 256 by loan)",
    },
    "formats": {
        "nargs": "+",
        "metavar": "FORMAT:CODEC",
        "help": "such as parquet:zstd csv:gzip",
    },
    "name": {"help": "the name of the table to create or to write to"},
    "source": {"metavar": "TABLE", "help": "the table in the database"},
    "url": {"help": "the JDBC URL of the database"},
    "connector": {
        "metavar": "FORMAT",
        "help": "a Spark connector to use instead of JDBC",
    },
    "connection": {
        "metavar": "FILE",
        "help": "JSON file of connection options, such as the user",
    },
    "connections": {
        "type": int,
        "help": "how many to open at once (default: %(default)s)",
    },
    "split_by": {
        "metavar": "COLUMN",
        "help": "an evenly spread number or date, such as a row id",
    },
    "increment": {
        "action": "store_true",
        "help": "fetch only periods after those imported",
    },
    "items": {"metavar": "PATH", "help": "the stored key-value table"},
    "topic": {
        "help": "a Kafka topic, or without --servers the path of a topic kept in a folder"
    },
    "servers": {"metavar": "HOST:PORT", "help": "the Kafka bootstrap servers"},
    "into": {
        "choices": ["table", "log", "region-totals", "traffic", "statuses"],
        "help": "what to keep up to date",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running at this interval, such as '5 minutes'",
    },
    "query": {"metavar": "NAME", "help": "one of the names that list-queries shows"},
    "data": {"metavar": "PATH", "help": "the folder with the standard tables"},
    "rows": {"type": int, "help": "how many rows to show (default: %(default)s)"},
}
