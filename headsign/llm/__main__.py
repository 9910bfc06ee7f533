"""Run one of the corpus operators on a data folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from headsign.llm import queries
from headsign.session import build_session, temporary_stages

QUERIES = (
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.document_likelihoods,
    queries.url_verdicts,
    queries.piece_digests,
    queries.stored_token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m headsign.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="NAME")
    parser.add_argument("--data", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_stages():
        queries_by_name[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
