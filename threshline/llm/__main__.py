"""``python -m threshline.llm QUERY DATA_DIR DESTINATION``: publish a query's result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser

from threshline.llm import queries
from threshline.session import get_session
from threshline.sources.publishing import publishing
from threshline.sources.tables import save_parquet


def main(argv: list[str] | None = None) -> None:
    """Run a built-in curation query over a folder of Parquet tables."""
    parser = ArgumentParser("threshline.llm", description=main.__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine's cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "sf_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("data_dir", help="folder of named Parquet tables")
            subparser.add_argument("destination", help="folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = get_session(f"threshline {args.query.__name__}", args.local)
    with publishing(spark, args.destination) as run:
        n_rows = save_parquet(args.query(spark, args.data_dir), run.folder)
    print(f"Wrote {n_rows:,} rows to {run.folder}")


if __name__ == "__main__":
    main()
