"""Build a training token store from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR STORE

Each stage consumes the previous stage's output. Results are materialized to shared scratch storage,
so losing an executor only requires recomputing part of one stage. Every stage except the last
preserves its input columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from heatline.llm.decontamination import drop_contaminated
from heatline.llm.mixing import mix_sources
from heatline.llm.quality_classifier import filter_by_quality
from heatline.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    store_and_digest,
    read_trusted_documents,
)
from heatline.llm.simhash import drop_near_duplicates
from heatline.scratch import materialize, new_scratch_dir, short_lived_scratch
from heatline.session import build_session
from heatline.sinks.tables import write_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Rows are scored on text only, and null or empty texts are dropped. If there are no trusted
    documents, all rows are kept.
    """
    return filter_by_quality(docs, read_trusted_documents(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of near-duplicates.

    Identical rows count as duplicates, as do all null and empty texts. Null IDs sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap the benchmark. Null or empty texts and clean duplicates are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight.

    Upsampled rows keep their ID. Null is treated as a separate source, and null text has no words.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to a token store and summarize the stored data.

    Null or empty text is encoded as just the end token. Null IDs sort last.
    """
    return store_and_digest(docs, store)


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing tokens to ``store`` or to scratch."""
    docs = read_corpus_table(spark, sf_dir)
    *filters, (last_name, last_stage) = STAGES
    for name, stage in filters:
        with short_lived_scratch():
            docs = write_table(stage(spark, docs, sf_dir), new_scratch_dir(spark, name))
    return materialize(last_stage(spark, docs, sf_dir, store), last_name)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("store", help="a new folder for the token store")
    args = parser.parse_args()
    summary_df = run(build_session("heatline corpus"), args.data_dir, args.store)
    summary_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
