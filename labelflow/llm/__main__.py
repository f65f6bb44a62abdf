"""Command-line interface for the corpus queries: ``python -m labelflow.llm QUERY DATA_DIR TARGET``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from labelflow.llm import queries
from labelflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="labelflow.llm")
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data_dir",
                help="the folder of documents.parquet and the other input tables",
            )
            subparser.add_argument("target", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.query(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
