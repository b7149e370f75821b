"""``python -m isotherm.llm QUERY TABLES OUT`` writes a named corpus query's result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from isotherm.llm.queries import QUERIES
from isotherm.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query, creating a Spark session if none is given."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="isotherm.llm", description="Queries over a corpus."
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument(
        "tables", help="the folder that holds the corpus's tables as NAME.parquet"
    )
    parser.add_argument("output", help="the folder to write, which must not exist")
    args = parser.parse_args(argv)
    queries[args.query](spark or build_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
