"""Run one corpus job: ``python -m tallyhouse.llm JOB INPUT OUTPUT``."""

import argparse
import inspect

from tallyhouse.llm import jobs
from tallyhouse.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            description = inspect.getdoc(job)
            subparser = subparsers.add_parser(name, description=description)
            subparser.add_argument("input_dir", help="the folder that holds the tables")
            subparser.add_argument(
                "output_dir", help="a new folder for the result, as Parquet"
            )
            subparser.set_defaults(job=job)
    parser.epilog = f"Jobs: {', '.join(subparsers.choices)}."
    args = parser.parse_args()
    args.job(build_session(), args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
