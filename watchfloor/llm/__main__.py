"""Run one of the corpus reports over a folder of tables and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from watchfloor.llm import jobs
from watchfloor.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(prog="watchfloor.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            report_parser = subparsers.add_parser(name, help=inspect.getdoc(job))
            report_parser.add_argument("data", help="the folder of input tables")
            report_parser.add_argument("output", help="a new folder for the result")
            report_parser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    arguments.job(build_session(arguments.job.__name__), arguments.data).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
