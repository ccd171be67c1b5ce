"""Run one of the corpus queries on a data folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from loanlake.llm import queries
from loanlake.session import start_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser("python -m loanlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="the folder with the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    QUERIES[args.query](start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
