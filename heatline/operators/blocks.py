"""Detect hot keys and range-partition their rows into ordered blocks without a sort.

Block boundaries are estimated from a sample. They affect only load balancing, never the results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS_PER_PARTITION = 8
ROWS_PER_BLOCK = 10_000
FEWEST_BLOCKS, MOST_BLOCKS = 64, 65_536
SAMPLES_PER_BLOCK = 16
# Total samples across all concurrently running tasks.
SAMPLES_PER_WAVE = 8_192

# A key is hot if it spans several blocks and either holds a large fraction of all rows or reaches
# the row threshold in the session config.
HOT_KEY_MIN_BLOCKS = 4
HOT_KEY_FRACTION = 0.25
HOT_KEY_ROWS_CONF = "spark.heatline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# At or above this value, a double cannot distinguish consecutive integers.
_MAX_SAFE_INTEGER = 2**53


@dataclass(frozen=True)
class BlockBoundaries:
    """The hot keys and the boundaries that split them, up to roughly `MOST_BLOCKS`."""

    # SQL expression that hashes the key columns.
    key_hash: str
    # SQL predicate that matches rows with a hot key.
    is_hot: str
    # Numeric ordering columns. The second breaks ties in the first.
    order: list[str]
    # Boundary values of the ordering columns, ascending.
    positions: list[tuple]

    @classmethod
    def of(
        cls, df: DataFrame, keys: list[str], order_cols: list[str]
    ) -> BlockBoundaries:
        """Eagerly sample ``df`` for boundaries that split hot keys into roughly equal blocks."""
        key_hash = f"xxhash64({', '.join(keys)})" if keys else "0"
        samples = _sample_rows(df, key_hash, order_cols)
        key_sizes = Counter()
        for sample in samples:
            key_sizes[sample.key] += sample.n_rows
        n_rows = key_sizes.total()
        n_blocks = min(len(samples) // SAMPLES_PER_BLOCK, n_rows // ROWS_PER_BLOCK)
        block_size = n_rows / max(FEWEST_BLOCKS, n_blocks)

        hot_key_rows = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
        )
        hot_threshold = max(
            HOT_KEY_MIN_BLOCKS * math.ceil(block_size),
            min(HOT_KEY_FRACTION * n_rows, hot_key_rows),
        )
        hot_keys = {key for key, size in key_sizes.items() if size >= hot_threshold}
        is_hot = (
            f"{key_hash} IN ({', '.join(map(str, sorted(hot_keys)))})"
            if hot_keys
            else "false"
        )
        hot_samples = sorted(sample for sample in samples if sample.key in hot_keys)
        return cls(
            key_hash,
            is_hot,
            order_cols,
            list(_iter_block_boundaries(hot_samples, block_size)),
        )

    def number_blocks(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, a block ID that is non-decreasing in each key's sort order.

        An unsplit key uses its hash with the sign bit set. Sorting by block ID first then avoids
        most comparisons of the keys themselves, which often share a prefix.
        """
        unsplit_id = F.expr(f"{self.key_hash} | shiftleft(1L, 63)")
        if not self.positions:
            return df.withColumn(output_col, unsplit_id)
        boundary_counts = Counter(position[0] for position in self.positions)
        # A value that spans whole blocks, such as a stuck clock's timestamp, gets its own bucket,
        # which is then split by the second ordering column.
        tied_values = {
            value
            for value, n in boundary_counts.items()
            if n > 1 and abs(value) < _MAX_SAFE_INTEGER
        }
        edges = [
            *boundary_counts,
            *[math.nextafter(value, math.inf) for value in tied_values],
        ]
        df = _bucketize(df, self.order[0], edges, "_coarse")
        bucket = F.col("_coarse")
        if tied_values and len(self.order) > 1:
            edges = [
                position[1] for position in self.positions if position[0] in tied_values
            ]
            df = _bucketize(df, self.order[1], edges, "_fine")
            sub_bucket = F.when(
                F.col(self.order[0]).isin(tied_values), F.col("_fine")
            ).otherwise(0)
            bucket = bucket * (len(edges) + 1) + sub_bucket
        block_id = F.when(F.expr(self.is_hot), bucket.cast("bigint")).otherwise(
            unsplit_id
        )
        return df.withColumn(output_col, block_id).drop("_coarse", "_fine")


class _WeightedSample(NamedTuple):
    """A sampled row and the number of rows it represents."""

    position: tuple
    key: int
    n_rows: int


def _sample_rows(
    df: DataFrame, key_hash: str, order_cols: list[str]
) -> list[_WeightedSample]:
    """Hash rows into a bounded number of buckets and sample one row from each.

    Sampling by fraction would require a row count first. This takes a single pass, in which each
    task populates only a few of the buckets.
    """
    spark = df.sparkSession
    target_blocks = BLOCKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = SAMPLES_PER_BLOCK * max(FEWEST_BLOCKS, min(target_blocks, MOST_BLOCKS))
    samples_per_task = max(
        SAMPLES_PER_BLOCK, SAMPLES_PER_WAVE // spark.sparkContext.defaultParallelism
    )

    keyed = df.selectExpr(f"{key_hash} AS _key", *order_cols)
    hashed = keyed.selectExpr("*", "xxhash64(*) AS _ticket")
    bucket_sql = f"(spark_partition_id() * {samples_per_task}L + pmod(_ticket, {samples_per_task})) % {n_buckets}"
    sample_cols = [F.min_by(name, "_ticket") for name in keyed.columns]
    buckets = (
        hashed.withColumn("_lot", F.expr(bucket_sql))
        .groupBy("_lot")
        .agg(F.count("*"), *sample_cols)
    )
    return [
        _WeightedSample(tuple(position), key, n)
        for _, n, key, *position in buckets.collect()
    ]


def _iter_block_boundaries(
    sorted_samples: Iterable[_WeightedSample], block_size: float
) -> Iterator[tuple]:
    """Yield a boundary each time the accumulated sample weight reaches ``block_size`` rows."""
    rows_in_block = 0
    for sample in sorted_samples:
        if rows_in_block >= block_size:
            yield sample.position
            rows_in_block = 0
        rows_in_block += sample.n_rows


def _bucketize(
    df: DataFrame, input_col: str, edges: Iterable[float], output_col: str
) -> DataFrame:
    """Add the number of ``edges`` at or below ``input_col``. Adding 0.0 normalises -0.0."""
    splits = sorted({-math.inf, *[edge + 0.0 for edge in edges], math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_place", outputCol=output_col)
    return bucketizer.transform(df.withColumn("_place", F.col(input_col) + 0.0)).drop(
        "_place"
    )
