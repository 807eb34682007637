"""Queries that run the corpus operators with production settings on a data directory.

The directory contains the tables ``documents`` (doc_id, text, source), ``benchmark`` (item_id,
text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.llm.decontamination import find_contamination
from heatline.llm.language_model import score_texts, train_ngram_model
from heatline.llm.license_rules import COMMON_NAME_RULES, RULES
from heatline.llm.licenses import scan_licenses
from heatline.llm.mixing import cyclic_weights, plan_mix
from heatline.llm.passages import find_repeated_passages
from heatline.llm.quality_classifier import score_quality
from heatline.llm.quality_rules import (
    POLICIES,
    apply_policy,
    build_quality_report,
    failed_rules,
)
from heatline.llm.simhash import find_near_duplicate_groups
from heatline.llm.token_counts import count_tokens
from heatline.llm.token_shards import read_token_store, write_token_store
from heatline.scratch import materialize, new_scratch_dir
from heatline.sources.tables import table_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
OUTPUT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
POLICY_VERSION = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is in the one fold of ``n_folds`` excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the positive quality labels, excluding the held-out third."""
    return read_corpus_table(spark, data_dir, "labels").where(
        (F.col("quality") == 1) & ~is_held_out(3)
    )


def store_and_digest(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum.

    ``path`` defaults to a new scratch directory.
    """
    path = path or new_scratch_dir(docs.sparkSession, "token-store")
    write_token_store(docs, path, OUTPUT_TOKENIZER, END_ID)
    stored_docs = read_token_store(docs.sparkSession, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts = count_tokens(read_corpus_table(spark, sf_dir), COUNTING_TOKENIZER)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, sf_dir), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum, read back from a new token store."""
    return store_and_digest(read_corpus_table(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality with a model given only positive labels outside the held-out fold."""
    scores = score_quality(
        read_corpus_table(spark, sf_dir), read_trusted_documents(spark, sf_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(3).alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on four of five folds."""
    docs = read_corpus_table(spark, sf_dir)
    model = train_ngram_model(docs.where(~is_held_out(5)))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.settings.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n, unnest([
        array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS run
    FROM worded WHERE is_item AND len(words) > 0),
places AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - n + 2)) AS place, unnest([
        array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM worded, (SELECT DISTINCT n FROM windows) WHERE NOT is_item),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + n)) AS word
          FROM places JOIN windows USING (run))
    GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matching items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, sf_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (n, span) -> n + span.last_word - span.first_word + 1) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of 50 or more words at least 80% similar to one in an earlier document."""
    return find_repeated_passages(read_corpus_table(spark, sf_dir))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence labels and name mentions of the four most common licences."""
    priorities = [RULES.index(rule) for rule in COMMON_NAME_RULES]
    mentions = F.filter(
        "detections", lambda detection: detection.priority.isin(priorities)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions.first_word).cast("long").alias("first_word"),
        F.array_max(mentions.first_word).cast("long").alias("last_word"),
        format_labels(mentions.label).alias("base_labels"),
        format_labels(F.concat(mentions.label, "labels")).alias("labels"),
        "score",
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the first and current policies per document, using a materialized quality report."""
    report = materialize(
        build_quality_report(read_corpus_table(spark, sf_dir)), "ledger"
    )
    bits = F.col("failure_bits")
    return apply_policy(report, POLICY_VERSION).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~POLICIES[1].keeps(bits)).alias("base_failed"),
        "kept",
        F.array_join(failed_rules(bits), ",").alias("failed_rules"),
    )
