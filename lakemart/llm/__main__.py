"""Run one corpus job over a data folder: ``python -m lakemart.llm JOB --data FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lakemart.registry import get_jobs
from lakemart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_jobs(["llm"])
    parser = argparse.ArgumentParser(
        "python -m lakemart.llm",
        description="\n".join(f"{name:20} {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with one <table>.parquet per input table",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, its start is printed",
    )
    args = parser.parse_args(argv)

    result = jobs[args.job](build_session(args.job), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
