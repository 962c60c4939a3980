"""Run one corpus query: ``python -m docketry.llm QUERY DATA_DIR OUTPUT``."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from docketry.errors import UsageError
from docketry.llm.queries import QUERIES
from docketry.session import session_builder
from docketry.sources.storage import write_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a query and write its result as a Parquet table. Return exit code 1 on a ``UsageError``."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m docketry.llm",
        description="Apply a corpus operator to a folder of tables.",
        epilog="\n".join(
            f"{name:20} {query.__doc__}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries, metavar="query")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        write_table(queries[args.query](spark, args.data_dir), args.output)
    except UsageError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
