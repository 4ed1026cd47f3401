"""``python -m martflow.llm <job> <tables> <output>`` writes a corpus job's result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from martflow.llm import queries
from martflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = ArgumentParser(
        prog="martflow.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name in queries.__all__:
        subparser = subparsers.add_parser(
            name, help=getattr(queries, name).__doc__.replace("%", "%%")
        )
        subparser.add_argument("tables", help="the folder with the corpus tables")
        subparser.add_argument(
            "output", help="a folder for the result, which must not exist yet"
        )
    args = parser.parse_args(argv)
    getattr(queries, args.job)(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
