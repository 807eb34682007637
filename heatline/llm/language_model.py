"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace and A to Z are lowercased. Each text gets one end token, which
also serves as the context for its first word. N-grams are identified by 64-bit hashes.

Training counts every n-gram without pruning. Counts are pre-aggregated per block of texts before
the shuffle, so even the most frequent word is sent to its shard only once per block. Scoring
broadcasts small models to avoid a shuffle. A model too large to broadcast stays sharded and the
lookup keys are shuffled to the shards instead. Both strategies produce the same results.

Exact word counts are stored alongside the filter to provide a unigram baseline for each score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.llm import bloom
from heatline.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    chained,
    hash_words_batch,
    split_batches_by_bytes,
    pack_binary,
    find_run_offsets,
    unpack_binary,
)
from heatline.llm.text import document_id, sanitized_text
from heatline.scratch import eager_shuffle_cleanup, materialize
from heatline.session import preferred_settings

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

_END_TOKEN = GOLDEN_GAMMA
# Large blocks shuffle fewer keys; small blocks use less memory alongside a broadcast model.
_BLOCK_BYTES = 4 << 20
_SMALL_BLOCK_BYTES = 1 << 20
_MIN_SHARDS = 32
_SHARD_DATA_COLUMNS = ("bits", "words", "counts")
# Each block or shard is a multi-megabyte row. By default, Parquet writes at least 100 rows at once
# and reads up to a whole row group, and a worker retains the memory of its largest Arrow batch.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BLOCK_BYTES * 7 // 8),
}

# Takes an n-gram length and its sorted, distinct keys, and returns one lookup result per key.
_Lookup = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramSettings:
    """Model parameters that tasks need in addition to the n-gram counts.

    Given a context seen ``c`` times, a word's probability is ``(count + a * p) / (c + a)``, where
    ``count`` is its count in that context, ``p`` is its probability given the next shorter context
    and ``a = back_off + c``. A context's interpolation weight therefore grows with its count but
    never exceeds 0.5. Unigrams use add-0.5 smoothing, and all out-of-vocabulary words share one
    extra vocabulary entry.
    """

    order: int
    n_shards: int
    n_tokens: int
    n_distinct: int
    back_off: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given word counts."""
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))


@dataclass(frozen=True)
class NgramModel:
    """A trained model. ``shards`` holds filter ``bits`` per (``n``, ``shard``) and word counts."""

    shards: DataFrame
    n_bytes: int
    settings: NgramSettings


def train_ngram_model(
    docs: DataFrame,
    order: int = 2,
    back_off: float = 100.0,
    text_bytes_per_shard: int = 8 << 20,
) -> NgramModel:
    """Train a model on all n-grams of up to ``order`` tokens. The filter grows with the counts.

    A null or empty text counts as one end token, and duplicate rows are each counted. Empty input
    produces a model with an empty vocabulary, which scores every text as 0.
    """
    texts = docs.select(sanitized_text().alias("text"))
    with eager_shuffle_cleanup(docs.sparkSession), preferred_settings(
        docs.sparkSession, _WIDE_ROW_PARQUET_OPTIONS
    ):
        return _train(texts, order, back_off, text_bytes_per_shard)


def _train(
    texts: DataFrame, order: int, back_off: float, text_bytes_per_shard: int
) -> NgramModel:
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(_MIN_SHARDS, math.ceil(n_bytes / text_bytes_per_shard))

    def count_ngrams(batches: Batches) -> Batches:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            for n, keys, is_valid in _iter_ngram_keys(*_tokenize(block["text"]), order):
                keys, counts = np.unique(keys[is_valid], return_counts=True)
                yield _pack_by_shard(n, n_shards, keys, counts=counts.astype(np.uint32))

    partial_counts = texts.mapInArrow(
        count_ngrams, "n long, shard long, keys binary, counts binary"
    )
    schema = "n long, shard long, bits binary, words binary, counts binary, total long"
    built_shards = partial_counts.groupBy("n", "shard").applyInArrow(
        _build_shard, schema
    )
    shards = materialize(built_shards, "ngram-model")
    sizes = shards.selectExpr(
        "sum(length(bits) + length(words) + length(counts)) AS n_bytes",
        "sum(IF(n = 1, total, 0)) AS n_tokens",
        "sum(length(words) DIV 8) AS n_distinct",
    )
    n_bytes, n_tokens, n_distinct = sizes.fillna(0).first()
    settings = NgramSettings(order, n_shards, n_tokens, n_distinct, back_off)
    return NgramModel(shards, n_bytes, settings)


def score_texts(
    docs: DataFrame, model: NgramModel, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the text's log10 probability under the model, ``base_score`` is its unigram log10
    probability from exact word counts, and ``n_known`` is the number of its tokens seen in
    training. The model is broadcast if its size is at most ``broadcast_bytes``, in which case every
    Python worker on an executor holds its own copy.

    A null or empty text counts as one end token. Duplicate rows and rows with a null id are
    preserved. Empty input produces empty output. Texts are never truncated, and other columns are
    ignored regardless of their names.
    """
    texts = docs.select(document_id(), sanitized_text().alias("text"))
    if model.n_bytes > broadcast_bytes:
        # Materialize here, since these settings no longer apply when the caller runs an action.
        with eager_shuffle_cleanup(docs.sparkSession), preferred_settings(
            docs.sparkSession, _WIDE_ROW_PARQUET_OPTIONS
        ):
            return materialize(_score_with_shuffle(texts, model), "scores")
    settings = model.settings
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(_collect_shards(model))

    def score_batches(batches: Batches) -> Batches:
        def lookup(n: int, keys: np.ndarray) -> np.ndarray:
            offsets, *buffers = broadcast_shards.value[n]
            shard_ids = bloom.assign_shards(keys, settings.n_shards)
            return _lookup_ngrams(
                n, keys, offsets[shard_ids], offsets[shard_ids + 1], buffers
            )

        for block in split_batches_by_bytes(batches, _SMALL_BLOCK_BYTES):
            yield _score_block(block["doc_id"], block["text"], settings, lookup)

    return texts.mapInArrow(score_batches, SCORES_SCHEMA)


def _collect_shards(model: NgramModel) -> dict[int, tuple]:
    """Collect the model to the driver as ``{n: (shard offsets into bits, bits, words, counts)}``."""
    columns = _SHARD_DATA_COLUMNS
    settings = model.settings
    sizes = np.zeros(
        (settings.order + 1, len(columns), settings.n_shards + 1), np.int64
    )
    for n, shard_id, *lengths in model.shards.select(
        "n", "shard", *map(F.length, columns)
    ).collect():
        sizes[n, :, shard_id + 1] = lengths
    offsets = sizes.cumsum(axis=2)
    buffers = [
        [np.empty(size, np.uint8) for size in ends] for ends in offsets[:, :, -1]
    ]
    for n, shard_id, *chunks in model.shards.select(
        "n", "shard", *columns
    ).toLocalIterator():
        for buffer, start, chunk in zip(buffers[n], offsets[n, :, shard_id], chunks):
            buffer[start : start + len(chunk)] = np.frombuffer(chunk, np.uint8)
    return {n: (offsets[n, 0], *buffers[n]) for n in range(1, settings.order + 1)}


def _score_with_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Shuffle each block's distinct n-grams to their shards for lookup, then score the blocks."""
    settings = model.settings

    def build_blocks(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            split_batches_by_bytes(batches, _BLOCK_BYTES), first_block_id
        ):
            list_columns = [
                pa.ListArray.from_arrays([0, len(block)], column)
                for column in block.columns
            ]
            yield pa.record_batch(
                [[block_id], *list_columns], ["block", "doc_ids", "texts"]
            )

    def build_requests(batches: Batches) -> Batches:
        for batch in batches:
            for block_id, block in zip(batch["block"], batch["texts"]):
                for n, keys, is_valid in _iter_ngram_keys(
                    *_tokenize(block.values), settings.order
                ):
                    # return_counts makes NumPy sort, which is much faster than using its hash table.
                    distinct_keys, _ = np.unique(keys[is_valid], return_counts=True)
                    rows = _pack_by_shard(n, settings.n_shards, distinct_keys)
                    yield rows.append_column("block", pa.repeat(block_id, len(rows)))

    def probe_shards(batches: Batches) -> Batches:
        current_shard_key, buffers = None, []
        for batch in batches:
            shard_keys = (
                batch["n"].to_numpy() * settings.n_shards + batch["shard"].to_numpy()
            )
            for start, end in pairwise(find_run_offsets(shard_keys)):
                rows = batch.slice(start, end - start)
                if shard_keys[start] != current_shard_key:
                    current_shard_key = shard_keys[start]
                    buffers = [rows[x][0].as_py() or b"" for x in _SHARD_DATA_COLUMNS]
                shard_requests = rows.select(
                    ["block", "n", "shard", "keys"]
                ).drop_null()
                keys, offsets = unpack_binary(shard_requests["keys"], np.uint64)
                keys, inverse = np.unique(keys, return_inverse=True)
                starts = np.zeros(len(keys), np.int64)
                results = _lookup_ngrams(
                    rows["n"][0].as_py(),
                    keys,
                    starts,
                    starts + len(buffers[0]),
                    buffers,
                )
                results = pack_binary(results[inverse], offsets)
                yield shard_requests.drop_columns("keys").append_column(
                    "found", results
                )

    def score_cogroup(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        def lookup(n: int, _keys: np.ndarray) -> np.ndarray:
            results = block_responses.filter(
                block_responses["n"].to_numpy() == n
            ).sort_by("shard")["found"]
            return unpack_binary(results.combine_chunks(), _lookup_dtype(n))[0]

        columns = (block[name][0].values for name in ("doc_ids", "texts"))
        return pa.table(_score_block(*columns, settings, lookup))

    blocks = texts.mapInArrow(
        build_blocks, "block long, doc_ids array<long>, texts array<string>"
    )
    blocks = materialize(blocks, "text-blocks")
    requests = blocks.mapInArrow(
        build_requests, "n long, shard long, keys binary, block long"
    )
    # Each shard row sorts directly before its requests, so any number of requests can be streamed.
    shards_and_requests = model.shards.unionByName(
        requests, allowMissingColumns=True
    ).repartition("n", "shard")
    responses = shards_and_requests.sortWithinPartitions(
        "n", "shard", "block"
    ).mapInArrow(probe_shards, "block long, n long, shard long, found binary")
    responses = materialize(responses, "answers")
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_cogroup, SCORES_SCHEMA)
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the offsets delimiting each text."""
    word_hashes, offsets = hash_words_batch(texts)
    return np.insert(word_hashes, offsets[1:], _END_TOKEN), offsets + np.arange(
        len(offsets)
    )


def _iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple]:
    """Yield each length ``n``, the key of the n-gram ending at each token, and a validity mask."""
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = tokens
    for n in range(1, order + 1):
        if n > 1:
            keys = chained(np.roll(keys, 1), tokens)
        yield n, keys, positions >= n - 2


def _pack_by_shard(
    n: int, n_shards: int, keys: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack keys and their values into one row per shard. Keys must be sorted in ascending order."""
    shard_ids, starts = np.unique(
        bloom.assign_shards(keys, n_shards), return_index=True
    )
    offsets = np.append(starts, len(keys))
    packed = {
        name: pack_binary(column, offsets)
        for name, column in {"keys": keys, **values}.items()
    }
    return pa.record_batch(
        {"n": np.full(len(shard_ids), n), "shard": shard_ids, **packed}
    )


def _build_shard(parts: pa.Table) -> pa.Table:
    keys, _ = unpack_binary(parts["keys"].combine_chunks(), np.uint64)
    counts, _ = unpack_binary(parts["counts"].combine_chunks(), np.uint32)
    sort_order = np.argsort(keys)
    starts = find_run_offsets(keys[sort_order])[:-1]
    keys = keys[sort_order[starts]]
    counts = np.add.reduceat(counts[sort_order], starts, dtype="<i8")
    n = parts["n"][0].as_py()
    shard_id = parts["shard"][0].as_py()
    unigram_buffers = (keys.tobytes(), counts.tobytes()) if n == 1 else (b"", b"")
    row = (
        n,
        shard_id,
        bloom.build_shard(keys, counts),
        *unigram_buffers,
        int(counts.sum()),
    )
    return pa.table(
        [[value] for value in row], ["n", "shard", "bits", "words", "counts", "total"]
    )


def _lookup_dtype(n: int) -> np.dtype:
    """Return the dtype of a lookup result: the filter level, plus the exact count for unigrams."""
    return np.dtype([("level", "u1")] + [("exact", "<i8")] * (n == 1))


def _lookup_ngrams(
    n: int, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, buffers: list[bytes]
) -> np.ndarray:
    bits, words, counts = buffers
    results = np.zeros(len(keys), _lookup_dtype(n))
    results["level"] = bloom.read_levels(
        np.frombuffer(bits, np.uint8), starts, ends, keys
    )
    if len(vocabulary := np.frombuffer(words, np.uint64)):
        indexes = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
        results["exact"] = np.frombuffer(counts, "<i8")[indexes] * (
            vocabulary[indexes] == keys
        )
    return results


def _score_block(
    doc_ids: pa.Array, texts: pa.Array, settings: NgramSettings, lookup: _Lookup
) -> pa.RecordBatch:
    tokens, offsets = _tokenize(texts)
    for n, keys, is_valid in _iter_ngram_keys(tokens, offsets, settings.order):
        distinct_keys, inverse = np.unique(keys[is_valid], return_inverse=True)
        results = lookup(n, distinct_keys)
        counts = np.zeros(len(tokens))
        counts[is_valid] = bloom.COUNT_BY_LEVEL[results["level"]][inverse]
        if n == 1:
            exact_counts = results["exact"][inverse]
            counts = np.minimum(counts, settings.n_tokens)
            probability = settings.unigram(counts)
        else:
            # An n-gram cannot outnumber its prefix or suffix; capping removes many false positives.
            context_counts = np.roll(lower_order_counts, 1) * is_valid
            counts = np.minimum(counts, np.minimum(context_counts, lower_order_counts))
            weight = settings.back_off + context_counts
            probability = (counts + weight * probability) / (context_counts + weight)
        lower_order_counts = counts

    def sum_per_text(values: np.ndarray) -> list:
        return [values[start:end].sum() for start, end in pairwise(offsets)]

    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_text(exact_counts > 0),
            "base_score": sum_per_text(np.log10(settings.unigram(exact_counts))),
            "score": sum_per_text(np.log10(probability)),
        }
    )
