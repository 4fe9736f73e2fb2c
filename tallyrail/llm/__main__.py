"""Run one of the named corpus queries on a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tallyrail.llm.queries import QUERIES
from tallyrail.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyrail.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session("tallyrail-llm"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
