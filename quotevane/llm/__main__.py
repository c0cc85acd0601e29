"""Run a corpus query: ``python -m quotevane.llm NAME DATA [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from quotevane.cli import add_query_subcommands, discover_queries
from quotevane.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line."""
    parser = argparse.ArgumentParser(prog="quotevane.llm")
    add_query_subcommands(parser, discover_queries(queries))
    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
