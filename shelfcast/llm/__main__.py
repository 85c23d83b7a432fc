"""Run one corpus operator over the tables of a data folder, and publish its result."""

import argparse

from pyspark.sql import SparkSession

from shelfcast.llm import queries
from shelfcast.session import build_session
from shelfcast.storage.location import Location
from shelfcast.storage.published import PublishedTable

QUERIES = (
    queries.html_extraction,
    queries.toxicity,
    queries.license_scan,
    queries.exact_dedup,
    queries.line_dedup,
    queries.simhash_near_dedup,
    queries.benchmark_decontamination,
    queries.token_counts,
    queries.best_fit_packing,
    queries.sharding,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog=f"python -m {__package__}", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.partition("\n")[0]
        )
        subparser.add_argument(
            "data", help="folder of tables, each named <table>.parquet"
        )
        subparser.add_argument(
            "output",
            help="folder to publish the result in; nothing in it is overwritten",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfcast {args.query.__name__}"
    )
    PublishedTable(Location(spark, args.output)).publish(args.query(spark, args.data))


if __name__ == "__main__":
    main()
