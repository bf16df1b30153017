"""Run a text job on a data folder, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from platemark.llm import queries
from platemark.workspace import get_or_create_session

JOBS = {
    name: job
    for name, job in vars(queries).items()
    if inspect.getmodule(job) is queries
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in the active Spark session, creating one if needed."""
    parser = ArgumentParser(prog="platemark.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
        job_parser.add_argument("data", help="the data folder")
        job_parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](get_or_create_session(args.job), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
