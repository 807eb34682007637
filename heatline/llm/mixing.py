"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document has an expected copy count of ``target / source_size``. A prefix sum of these counts
within each source, shifted by a single random offset, assigns each document an interval, and the
document is emitted once per integer in that interval. Documents are sorted by size, so a source's
sampled word count differs from its target by less than its longest document; independent sampling
would have a much larger error.

The operators read ``source`` in addition to ``doc_id`` and ``text``. Sources are never collected to
the driver, so ``source`` can have high cardinality (e.g. web hosts) and be heavily skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.llm.prefix_sums import add_prefix_sum
from heatline.llm.text import (
    WHITESPACE_WORD_PATTERN,
    count_matches,
    document_key,
    deduplicate_by_key,
    unique_column_name,
    sanitized_text,
)
from heatline.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_FIXED_POINT = "decimal(17, 12)"


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Use the key None for the null source."""
    map_literals = [
        F.lit(x)
        for name, w in weights.items()
        if name is not None
        for x in (name, float(w))
    ]
    mapped_weight = F.try_element_at(
        F.create_map(*map_literals).cast("map<string, double>"), F.col("source")
    )
    weight = F.when(F.isnull("source"), float(weights.get(None, default))).otherwise(
        mapped_weight
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_keys = [F.col("source").asc_nulls_last()]
        ranked = add_prefix_sum(
            sources.withColumn("one", F.lit(1)), F.lit(0), sort_keys, "one"
        )
        weight = F.get(
            F.lit([float(w) for w in cycle]), F.col("sum_before") % len(cycle)
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are word counts. A budget of ``share`` times the total word count is allocated to sources
    in proportion to their ``weights``. Each target is capped at ``max_repeats`` times the source
    size, and the excess is redistributed to the other sources.

    Null is treated as a regular source. Null and empty texts have size 0 and are sampled normally,
    but a source with no words or zero weight gets no copies. Rows with the same id, source and text
    are sampled as one duplicate group, whose copies are distributed evenly across its rows. Ties in
    size are broken by a hash seeded with ``seed``, so results are deterministic on any cluster.
    Empty input produces empty output. Texts are never truncated, and other columns are ignored
    regardless of their names.
    """
    groups = _sample_duplicate_groups(docs, weights, share, max_repeats, seed)
    copies_expr = (
        "block_copies DIV n_rows + IF(member < block_copies % n_rows, 1, 0) AS copies"
    )
    return _replicate_rows(groups, "n_rows", "member").selectExpr(
        "key.doc_id", "key.source", "size", "source_size", "target", copies_expr
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to its copy count in `plan_mix`. Copies keep the original id.

    Rows with the same id, source and text are deduplicated to one representative row before
    replication. Other columns pass through regardless of their names.
    """
    key_col, copies_col, index_col = (
        unique_column_name(docs, name) for name in ("key", "copies", "copy")
    )
    groups = _sample_duplicate_groups(docs, weights, share, max_repeats, seed).where(
        "block_copies > 0"
    )
    plan = groups.select(
        F.col("key").alias(key_col), F.col("block_copies").alias(copies_col)
    )
    sampled_docs = deduplicate_by_key(docs, _duplicate_group_key(), key_col).join(
        plan, key_col
    )
    return _replicate_rows(sampled_docs, copies_col, index_col).drop(
        key_col, copies_col, index_col
    )


def _duplicate_group_key() -> Column:
    return document_key(F.col("source").cast("string").alias("source"))


def _sample_duplicate_groups(
    docs: DataFrame, weights: Weights, share: float, max_repeats: int, seed: int
) -> DataFrame:
    """Return one row per group of ``n_rows`` duplicates, with its total copies in ``block_copies``."""
    doc_sizes = docs.select(
        _duplicate_group_key().alias("key"),
        count_matches(sanitized_text(), WHITESPACE_WORD_PATTERN).alias("size"),
    )
    groups = materialize(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("n_rows")), "sizes"
    )
    sources = groups.groupBy("key.source").agg(
        F.expr("sum(size * n_rows) AS source_size")
    )
    targets = _allocate_targets(
        materialize(weights(sources), "sources"), share, max_repeats
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _FIXED_POINT
    )
    with_targets = groups.join(targets, F.col("key.source").eqNullSafe(F.col("source")))
    with_targets = with_targets.withColumn(
        "expected", (sampling_rate * F.col("n_rows")).cast("decimal(27, 12)")
    )
    sort_keys = [F.col("size"), F.xxhash64(F.lit(seed), "key"), F.col("key")]
    with_prefix_sum = add_prefix_sum(
        with_targets, F.col("source"), sort_keys, "expected"
    )

    random_offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**12)) / 1e12
    interval_start = F.col("sum_before").cast("decimal(30, 12)") + random_offset.cast(
        _FIXED_POINT
    )
    n_copies = F.floor(interval_start + F.col("expected")) - F.floor(interval_start)
    return with_prefix_sum.withColumn("block_copies", n_copies.cast("long"))


def _allocate_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing excess from capped sources."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        capped_words = F.sum(F.when(is_capped, cap).otherwise(0))
        stats = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            (F.sum("source_size") * share - capped_words).alias("rest"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if stats.n_capped <= n_capped or not stats.weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = stats.rest / stats.weight
        n_capped = stats.n_capped


def _replicate_rows(
    df: DataFrame, count_col: str, index_col: str, chunk_size: int = 1 << 16
) -> DataFrame:
    """Repeat each row ``count_col`` times, with a zero-based copy index in ``index_col``.

    Counts must be positive. Indexes are exploded in chunks to avoid building a large array.
    """
    last_index = F.col(count_col) - 1
    chunk_starts = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    chunk_indexes = F.sequence(
        F.col(index_col), F.least(F.col(index_col) + chunk_size - 1, last_index)
    )
    return chunk_starts.withColumn(index_col, F.explode(chunk_indexes))
