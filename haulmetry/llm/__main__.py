"""Run a corpus query over a dataset folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from haulmetry.llm.queries import QUERIES
from haulmetry.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m haulmetry.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:26}{query.__doc__}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=list(queries), metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    result_df = queries[args.name](
        build_session(f"haulmetry {args.name}"), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
