"""Run one of the corpus queries and save its result: ``python -m pagesheaf.llm QUERY INPUTS OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pagesheaf.llm import queries
from pagesheaf.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="pagesheaf.llm", description="Prepare documents for training."
    )
    parser.add_argument("query", choices=sorted(queries_by_name))
    parser.add_argument(
        "inputs", help="folder that holds documents.parquet or conversations.parquet"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        SparkSession.getActiveSession() or build_session(), args.inputs
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
