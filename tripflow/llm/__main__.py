"""``python -m tripflow.llm``: run a corpus query on a directory of tables."""

import argparse
from collections.abc import Sequence

from tripflow import cli
from tripflow.catalog import find_functions_by_params
from tripflow.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified by ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(
        prog="python -m tripflow.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    cli.add_commands(
        subparsers, find_functions_by_params([queries], "spark", "data_dir")
    )
    cli.main(argv, parser)


if __name__ == "__main__":
    main()
