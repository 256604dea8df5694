"""Run a corpus job from the command line, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from bankloom.llm.jobs import JOBS
from bankloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="bankloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder to write the result to"
        )
        job_parser.add_argument(
            "--master", help="Spark master, if spark-submit has not set one"
        )
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
