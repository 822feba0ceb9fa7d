"""Run one of the corpus queries over a folder of tables and publish its result."""

from __future__ import annotations

from argparse import ArgumentParser

from editscreen.llm.queries import QUERIES
from editscreen.session import build_session
from editscreen.sources.folders import publish_table


def main() -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser("editscreen.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("--tables", required=True, help="the data folder")
    parser.add_argument(
        "--output", required=True, help="where the result is published as a new version"
    )
    args = parser.parse_args()
    publish_table(queries_by_name[args.name](build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
