"""Run a text operator with its production settings on a corpus directory and write the result as Parquet."""

import argparse

from tillroll.catalogue import discover_queries
from tillroll.llm import queries
from tillroll.session import build_session
from tillroll.sources.scratch import clear_scratch


def main() -> None:
    query_registry = discover_queries(queries)
    parser = argparse.ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    parser.add_argument("name", choices=query_registry)
    parser.add_argument("--corpus", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    spark = build_session()
    try:
        query_registry[args.name](spark, args.corpus).write.parquet(args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
