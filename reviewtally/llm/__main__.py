"""Run a corpus job on the tables in a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from reviewtally.catalog import get_job_summary
from reviewtally.llm import jobs
from reviewtally.session import build_session
from reviewtally.sinks.tables import save


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m reviewtally.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job is not jobs.table and list(inspect.signature(job).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            command = commands.add_parser(name, help=get_job_summary(job))
            command.add_argument(
                "--data", required=True, help="folder that holds the tables"
            )
            command.add_argument(
                "--output",
                required=True,
                help="folder in which to write a table of the job's name",
            )
            command.set_defaults(job=job)
    args = parser.parse_args(argv)
    save(args.job(build_session(args.master), args.data), args.output, args.name)


if __name__ == "__main__":
    main()
