"""Apply one corpus operator to a whole table: `python -m starloom.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from starloom.jobs import get_entry_points
from starloom.llm import queries
from starloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its output as Parquet."""
    jobs = get_entry_points(queries)
    parser = argparse.ArgumentParser(
        prog="python -m starloom.llm",
        description="Apply one corpus operator to a whole table.",
        epilog="\n".join(
            ["jobs:", *(f"  {name:<30}{job.__doc__}" for name, job in jobs.items())]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument(
        "--source",
        required=True,
        help="the folder of documents, pages or embeddings as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
