"""Detect exact and near-duplicate passages across documents using collinear chaining.

1. Extract *seeds* from each document: hashes of word n-grams, selected by content so that identical
   text yields identical seeds. Short seeds are dense and tolerate edits. Long seeds stay selective
   in a corpus where every short phrase occurs, and every minimum-length exact repeat contains one.
2. Join each occurrence of a shared seed to its first occurrence only. This keeps the number of
   links linear, rather than quadratic, in the number of documents that share a passage.
3. Chain the seeds that link two documents and align the words around each chain; see
   `heatline.llm.chaining`. The alignment receives only those regions, never two full texts.
4. A seed's first document may contain only part of what two later documents share. Wherever the
   words around a long seed are not fully covered by a passage, use every minimum-length window as
   a seed and repeat steps 2 and 3. This guarantees that every word of an exact repeat is found.
5. The steps above resolve most duplicates cheaply. Next, compare each uncovered short n-gram with
   all earlier documents that contain it; see `heatline.llm.holders`. Align the likely candidates,
   earliest first, until the n-gram is covered or no candidates remain. One shared n-gram is enough,
   and the n-grams are short enough that the allowed edits leave at least one per passage intact.

The regions around n-grams and chains can total many times the corpus size. They are measured first,
then shuffled in enough passes to keep each shuffle proportional to the corpus. A step's scratch
tables are dropped when it ends. Texts are shuffled once, into a table bucketed by document that all
later steps read from.

Words are split on ASCII whitespace, lowercased (A to Z only) and compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatline.llm import chaining, holders, seeds
from heatline.llm.arrays import lengths_to_offsets
from heatline.llm.packing import choose_bucket_count, choose_pass_count
from heatline.llm.seeds import NAME
from heatline.llm.text import (
    WHITESPACE_WORD_PATTERN,
    remove_spans,
    document_key,
    merge_spans,
    sanitized_text,
)
from heatline.operators.keyed import join_aggregate
from heatline.scratch import (
    eager_shuffle_cleanup,
    materialize,
    materialize_bucketed,
    scratch_step,
)
from heatline.session import preferred_settings

_NULL_ID_SENTINEL = 2**63 - 1
_CHAINS_PER_TASK = 2048
# Keep batches small: a row can hold a block of documents, and workers retain their peak memory.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}
_SPARK_CONF = {
    **_SMALL_BATCH_CONF,
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.enable.dictionary": "false",
}

_SPAN_COLUMNS = ("first_word", "last_word", "source_first_word", "source_last_word")


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_similarity: float = 0.8,
    seed_words: int = 5,
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also appear in an earlier document.

    Each row has ``doc_id``, ``source_doc_id``, the zero-based ``first_word`` and ``last_word`` of
    the passage, the corresponding source positions, and ``similarity``, the fraction of aligned
    words that match. The source is the first document containing the passage's seeds or, if that
    overlap is too small, the next document containing the passage. Passages nested inside another
    passage of the same document are dropped. Documents with no repeated passages produce no rows.

    Documents are ordered by ascending id, nulls last, with ties broken by a hash of the text. Rows
    with the same id and text count as one document. Null and empty texts have no passages, and
    repeats within a single text are ignored. Empty input returns an empty result. Texts are never
    truncated, and other columns are ignored regardless of their names.
    """
    passages = _find_passages(docs, min_words, min_similarity, seed_words)
    return passages.select("key.doc_id", "source_doc_id", *_SPAN_COLUMNS, "similarity")


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_similarity: float = 0.8,
    seed_words: int = 5,
) -> DataFrame:
    """Remove the text matched by `find_repeated_passages`, keeping all rows and first occurrences."""
    passages = _find_passages(docs, min_words, min_similarity, seed_words)
    return remove_spans(
        docs, _merge_covered_spans(passages, ["key"]), WHITESPACE_WORD_PATTERN
    )


def _find_passages(
    docs: DataFrame, min_words: int, min_similarity: float, seed_words: int
) -> DataFrame:
    if not 2 <= 2 * seed_words <= min_words:
        raise ValueError("min_words must be at least twice seed_words.")
    # Seeds are numerous, so they use a compact document identifier instead of the full key.
    texts = docs.select(
        document_key().alias("key"),
        F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)).cast("long").alias("doc"),
        F.hash("text").alias("variant"),
        sanitized_text().alias("text"),
    )
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), preferred_settings(
        spark, _SPARK_CONF
    ), scratch_step() as persist_result:
        encoded_docs = seeds.word_codes(texts, seed_words, min_words // 2, min_words)
        encoded_docs = materialize_bucketed(encoded_docs, "word-codes", NAME)
        n_words = encoded_docs.agg(F.sum("n_words")).first()[0] or 0
        passages = _match_first_occurrences(
            encoded_docs, n_words, seed_words, min_words, min_similarity
        )
        ngram_size = min(
            seed_words, chaining.guaranteed_match_length(min_words, min_similarity)
        )
        passages = _add_remaining_passages(
            passages, encoded_docs, n_words, ngram_size, min_words, min_similarity
        )
        return persist_result(_drop_nested_passages(passages), "passages")


def _match_first_occurrences(
    encoded_docs: DataFrame,
    n_words: int,
    seed_words: int,
    min_words: int,
    min_similarity: float,
) -> DataFrame:
    """Find passages by matching each seed to its first occurrence. Covers all exact repeats."""
    long_seed_words = min_words // 2
    n_buckets = choose_bucket_count(encoded_docs, n_words)
    with scratch_step() as persist_result:

        def align_links(links: DataFrame, min_matched: int) -> DataFrame:
            pass_results = _align(
                links, min_matched, encoded_docs, n_words, min_words, min_similarity
            )
            return _union(persist_result(df, "passages") for df in pass_results)

        seed_links = materialize(
            seeds.link_seeds(encoded_docs, seed_words, long_seed_words, n_buckets),
            "links",
        )
        passages = align_links(seed_links, 2 * seed_words)

        # The windows represented by a long seed start up to this many words before or after it.
        lookback = min_words - long_seed_words
        lookahead = long_seed_words - 1
        long_seeds = materialize(
            seeds.unpack_occurrences(seed_links, long_seed_words), "long-seeds"
        )
        uncovered_seeds = _filter_uncovered_links(
            long_seeds.where("is_later"), passages, -lookback, lookahead + min_words
        )
        positions = join_aggregate(
            long_seeds, uncovered_seeds.select("seed").distinct(), ["seed"], "left_semi"
        )
        positions = positions.groupBy(*NAME).agg(F.collect_set("at").alias("places"))
        positions = materialize(positions, "places")
        candidate_docs = positions.join(
            seeds.prefilter_by_ids(
                encoded_docs, positions.select("doc"), positions.count()
            ),
            NAME,
        )
        window_links = seeds.link_windows(
            candidate_docs, range(-lookback, lookahead + 1), min_words, n_buckets
        )
        uncovered_links = _assign_buckets(
            _filter_uncovered_links(window_links, passages, 0, min_words), n_buckets
        )
        return passages.unionByName(align_links(uncovered_links, min_words))


def _add_remaining_passages(
    passages: DataFrame,
    encoded_docs: DataFrame,
    n_words: int,
    ngram_size: int,
    min_words: int,
    min_similarity: float,
) -> DataFrame:
    """Add the passages around all shared n-grams that ``passages`` does not yet cover."""
    docs_with_spans = encoded_docs.join(
        _merge_covered_spans(passages, NAME), NAME, "left"
    )
    ngrams = holders.shared_runs(
        docs_with_spans, n_words, ngram_size, min_words, min_similarity
    )
    n_candidates = 2
    margin = chaining.MARGIN + 2 * min_words
    occurrence_keys = ["seed", *NAME, "at"]
    while True:
        ngrams = holders.screened_runs(
            ngrams, encoded_docs, n_words, min_words, min_similarity, n_candidates
        )
        source = F.inline("sources").alias("source_doc", "source_variant", "source_at")
        links = ngrams.select(
            *occurrence_keys, F.lit(ngram_size).alias("length"), source
        )
        links = _assign_buckets(links, choose_bucket_count(encoded_docs, n_words))
        with scratch_step() as persist_result:
            for new_passages in _align(
                links,
                ngram_size,
                encoded_docs,
                n_words,
                min_words,
                min_similarity,
                margin,
            ):
                passages = passages.unionByName(
                    persist_result(new_passages, "passages")
                )
        pending_ngrams = (
            _filter_uncovered_links(ngrams.where("has_more"), passages, 0, ngram_size)
            .select(*occurrence_keys)
            .distinct()
        )
        pending_ngrams = materialize(
            pending_ngrams.withColumn("asks", F.lit(True)), "asking"
        )
        if pending_ngrams.isEmpty():
            return passages
        occurrences = join_aggregate(
            ngrams.drop("asks"),
            pending_ngrams.select("seed").distinct(),
            ["seed"],
            "left_semi",
        )
        occurrences = occurrences.join(pending_ngrams, occurrence_keys, "left").fillna(
            {"asks": False}
        )
        ngrams = materialize(holders.group_runs_by_document(occurrences), "shared-runs")
        n_candidates = 32 * n_candidates


def _assign_buckets(links: DataFrame, n_buckets: int) -> DataFrame:
    return links.withColumn("bucket", F.pmod(F.xxhash64(*NAME), n_buckets))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _merge_covered_spans(passages: DataFrame, key_columns: list[str]) -> DataFrame:
    """Merge each document's passages into an array of covered ``spans``."""
    spans = passages.groupBy(*key_columns).agg(
        F.collect_set(F.struct(*_SPAN_COLUMNS[:2])).alias("spans")
    )
    return spans.withColumn("spans", merge_spans(F.col("spans")))


def _filter_uncovered_links(
    links: DataFrame, passages: DataFrame, start: int, end: int
) -> DataFrame:
    """Keep links whose word range ``[at + start, at + end)`` is not fully covered by ``passages``."""
    covers_range = f"span.first_word <= greatest(at + {start}, 0) AND span.last_word + 1 >= at + {end}"
    links_with_spans = join_aggregate(
        links, _merge_covered_spans(passages, NAME), NAME, "left"
    )
    return links_with_spans.where(
        f"spans IS NULL OR NOT exists(spans, span -> {covers_range})"
    ).drop("spans")


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    tiebreakers = (
        F.desc("last_word"),
        F.desc("similarity"),
        F.asc_nulls_last("source_doc_id"),
    )
    window = Window.partitionBy(*NAME).orderBy(
        "first_word", *tiebreakers, *_SPAN_COLUMNS[2:]
    )
    max_previous_end = F.max("last_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return passages.withColumn("reached", max_previous_end).where(
        "reached IS NULL OR reached < last_word"
    )


def _align(
    links: DataFrame,
    min_matched: int,
    encoded_docs: DataFrame,
    n_words: int,
    min_words: int,
    min_similarity: float,
    margin: int = chaining.MARGIN,
) -> Iterator[DataFrame]:
    """Align the chains from `seeds.find_candidate_chains` and yield the passages of each pass.

    Chains are assigned to passes by document hash.
    """
    fields = [(name, pa.int32()) for name in _SPAN_COLUMNS] + [
        ("similarity", pa.float64())
    ]

    @F.arrow_udf(
        f"array<struct<{': int, '.join(_SPAN_COLUMNS)}: int, similarity: double>>"
    )
    def align(
        chain_lists: pa.Array, regions: pa.Array, source_regions: pa.Array
    ) -> pa.Array:
        rows = zip(_iter_match_lists(chain_lists), zip(regions, source_regions))
        passages = (
            _align_chain(*row, min_words, min_similarity, margin) for row in rows
        )
        return pa.array(passages, pa.list_(pa.struct(fields)))

    def get_byte_range(position_field: str) -> tuple[Column, Column]:
        """Return a region's one-based start and its size, in bytes. Each word code is four bytes."""
        first = F.col("chain")[0]
        last = F.element_at("chain", -1)
        start = F.greatest(first[position_field] - margin, F.lit(0))
        return 4 * start + 1, 4 * (
            last[position_field] + last["length"] + margin - start
        )

    def extract_region(start: Column, size: Column) -> Column:
        # A generator forces evaluation at this point in the plan. A plain projection would be
        # deferred, leaving every chain row to carry all of its document's words until then.
        return F.explode(F.array(F.substring("codes", start, size)))

    chains = materialize(seeds.find_candidate_chains(links, min_matched), "chains")
    start, size = get_byte_range("source_at")
    source_key = F.struct(*(F.col(f"source_{name}").alias(name) for name in NAME))
    chains = chains.withColumn("source", source_key)
    n_chains, n_bytes = chains.agg(F.count("*"), F.sum(size)).first()
    target_docs = seeds.prefilter_by_ids(encoded_docs, chains.select("doc"), n_chains)
    source_docs = seeds.prefilter_by_ids(
        encoded_docs, chains.select("source_doc"), n_chains
    )
    source_region = extract_region(start - F.col("n_skipped"), size).alias(
        "source_region"
    )
    passages = F.inline(align("chain", "region", "source_region"))
    # Wide regions are slow to align and skewed towards a few documents, so they are repartitioned.
    has_wide_margin = margin > chaining.MARGIN
    # Regions get half of each pass's budget, since the source slices are shuffled as well.
    n_passes = choose_pass_count(
        (6 if has_wide_margin else 2) * (n_bytes or 0), n_words
    )
    n_partitions = choose_bucket_count(
        encoded_docs, n_chains // n_passes, _CHAINS_PER_TASK
    )
    for pass_index in range(n_passes):
        in_pass = F.pmod(F.xxhash64(*NAME), n_passes) == pass_index
        pass_chains = chains.where(in_pass)
        chains_with_source = pass_chains.join(
            _slice_source_regions(source_docs, pass_chains, start, size), "source"
        )
        chains_with_source = chains_with_source.select(
            *NAME, "chain", "source_doc_id", source_region
        )
        region_pairs = chains_with_source.join(target_docs.where(in_pass), NAME)
        region_pairs = region_pairs.withColumn(
            "region", extract_region(*get_byte_range("at"))
        )
        if has_wide_margin:
            region_pairs = region_pairs.repartition(
                n_partitions, *NAME, "source_doc_id", "chain"
            )
        yield region_pairs.select(*NAME, "key", "source_doc_id", passages)


def _slice_source_regions(
    source_docs: DataFrame, chains: DataFrame, start: Column, size: Column
) -> DataFrame:
    """Slice the ``codes`` of each ``source`` to the byte range that its chains need.

    The result is rekeyed to avoid a bucketed join, which could not split a skewed source key.
    """
    byte_ranges = chains.groupBy(*(F.col("source")[name].alias(name) for name in NAME))
    byte_ranges = byte_ranges.agg(
        F.min(start).alias("start"), F.max(start + size).alias("end")
    )
    return source_docs.join(byte_ranges, NAME).select(
        F.struct(*NAME).alias("source"),
        F.col("key.doc_id").alias("source_doc_id"),
        (F.col("start") - 1).alias("n_skipped"),
        F.substring("codes", F.col("start"), F.col("end") - F.col("start")).alias(
            "codes"
        ),
    )


def _align_chain(
    chain: list,
    regions: tuple[pa.BinaryScalar, ...],
    min_words: int,
    min_similarity: float,
    margin: int,
) -> list[tuple]:
    start, source_start = (max(0, pos - margin) for pos in chain[0][:2])
    relative_matches = [
        chaining.Match(pos - start, source_pos - source_start, length)
        for pos, source_pos, length in chain
    ]
    word_codes = (
        np.frombuffer(region.as_buffer(), np.int32).tolist() for region in regions
    )
    return [
        (
            start + passage[0].at,
            start + passage[-1].end - 1,
            source_start + passage[0].source_at,
            source_start + passage[-1].source_end - 1,
            chaining.similarity(passage),
        )
        for passage in chaining.passages(
            chaining.align_chain(relative_matches, *word_codes),
            min_words,
            min_similarity,
        )
    ]


def _iter_match_lists(column: pa.Array):
    """Yield the matches in each row of an Arrow list column as a list of tuples."""
    fields = [field.to_numpy() for field in column.flatten().flatten()]
    for start, end in pairwise(
        lengths_to_offsets(column.value_lengths().to_numpy()).tolist()
    ):
        yield list(zip(*(field[start:end].tolist() for field in fields)))
