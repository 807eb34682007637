"""Run one of the corpus queries over a data folder, and write its result as a Parquet table."""

import argparse

from heatline.llm import queries
from heatline.session import build_session
from heatline.sinks.tables import publish_table

QUERIES = (
    queries.token_counts,
    queries.simhash_groups,
    queries.source_mix,
    queries.token_store,
    queries.quality_scores,
    queries.language_model_scores,
    queries.benchmark_overlap,
    queries.repeated_passages,
    queries.license_labels,
    queries.rule_verdicts,
)


def main(argv: list[str] | None = None) -> None:
    """Parse ``argv`` and run the selected query."""
    parser = argparse.ArgumentParser(prog="heatline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument("--output", required=True)
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"heatline {args.query.__name__}")
    publish_table(args.query(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
