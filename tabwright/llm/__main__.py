"""Run a corpus job on a data directory and write the result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tabwright.llm import jobs
from tabwright.runtime import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tabwright.llm", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0]
            )
            subparser.add_argument("data_dir")
            subparser.add_argument("output", help="a folder that does not exist yet")
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark_conf = dict(entry.split("=", 1) for entry in args.conf)
    spark = (
        session_builder()
        .appName(args.job.__name__)
        .config(map=spark_conf)
        .getOrCreate()
    )
    args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
