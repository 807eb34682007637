"""Bringing short runs of words together with all the documents that hold them.

A run *asks* if it is not yet in a passage. The occurrences of a run are laid out in grids of cells,
the asking ones by row and the holders by column, so that each pair meets in one cell. Two that have
the same word ``before`` them need not meet, since the run from that word stands for them. Inside a
common line nearly all have the same. Those are *usual*, and ask in a grid that holds only the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.llm import screening
from heatline.llm.arrays import Batches, bounds_of, chained, pack, unpack
from heatline.llm.packing import (
    Records,
    count_buckets,
    count_passes,
    dealt,
    gathered,
    group_bounds,
    group_numbers,
    in_slices,
    merged,
    over_groups,
    packed_schema,
    portions,
    ranges,
    repeated,
    taken,
)
from heatline.llm.seeds import NAME, narrowed, run_hashes
from heatline.scratch import materialize, scratch_step

# All runs of a large corpus are shuffled in so many parts, so that the disk holds one at a time.
_PARTS = 3
# A block takes no further slice once it has so many words or texts.
_BLOCK_WORDS, _BLOCK_TEXTS = 1 << 22, 1 << 15
# The holders in one cell, and the runs that are screened at once.
_CELL_ROWS = 24_000
_BUCKET_ROWS = 1 << 15
# A second grid is made if it keeps so many pairs apart for each occurrence.
_SPARED_PAIRS = 128

_TEXTS = {"doc": np.int64, "variant": np.int32, "n_words": np.int32}
_WORDS = {"codes": np.uint32, "asks": np.bool_}
_RUN = {"seed": np.int64, "at": np.int32, "before": np.int32, "asks": np.bool_}
_SIDES = ("height", "width", "usual_height", "usual_width")
_GRID_RUN = {**_RUN, "usual": np.bool_, **dict.fromkeys(_SIDES, np.int32)}
_BLOCK_RUN = {**_RUN, "text": np.uint16}
_NAMED_RUN = {"doc": np.int64, "variant": np.int32, **_GRID_RUN}
_CELL_RUN = {**_NAMED_RUN, "cell": np.int64, "holds": np.bool_, "around": np.uint8}
_TYPES = {np.int64: "long", np.int32: "int", np.bool_: "boolean"}
_FIELDS = ", ".join(f"{name} {_TYPES[kind]}" for name, kind in _GRID_RUN.items())


def shared_runs(
    texts: DataFrame, n_words: int, length: int, min_words: int, min_similarity: float
) -> DataFrame:
    """Per document, the ``runs`` where equal text may begin within a passage, if any holder asks.

    ``texts`` have ``codes``, and the ``spans`` that are already in passages.
    """
    with scratch_step() as keep:
        runs = _dense_runs(texts, n_words, length, min_words, min_similarity)
        return keep(_with_partners(runs, n_words), "shared-runs")


def _dense_runs(
    texts: DataFrame, n_words: int, length: int, min_words: int, min_similarity: float
) -> DataFrame:
    """Packed by seed, the runs that lie among as many shared ones as a passage needs."""

    def per_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = block.sort_by("first_text")
        names = gathered(block, _TEXTS)
        runs = gathered(answers, _GRID_RUN)
        bounds = bounds_of(names.pop("n_words"))
        is_shared = np.zeros(bounds[-1], bool)
        is_shared[gathered(answers, {"shared": np.int32})["shared"]] = True
        # Inside a loop, runs are not looked up, so any of them may be shared.
        is_shared[gathered(block, {"loops": np.int32})["loops"]] = True
        dense = np.zeros_like(is_shared)
        for first, last in pairwise(
            [*block["first_text"].to_pylist(), len(bounds) - 1]
        ):
            words = slice(bounds[first], bounds[last])
            ends = bounds[first : last + 1]
            dense[words] = screening.among_enough_seeds(
                is_shared[words], ends - ends[0], length, min_words, min_similarity
            )
        kept = np.flatnonzero(dense[runs["at"]])
        runs = taken(runs, kept[np.argsort(runs["at"][kept])])
        text_of = group_numbers(np.searchsorted(runs["at"], bounds))
        runs["at"] = (runs["at"] - bounds[text_of]).astype(np.int32)
        return pa.Table.from_batches(
            [dealt(taken(names, text_of) | runs, runs["seed"], n_buckets)]
        )

    n_parts = min(_PARTS, count_passes(n_words * _n_bytes(_BLOCK_RUN), n_words))
    n_buckets = count_buckets(texts, n_words)
    with scratch_step() as keep:
        blocks = materialize(_blocks(texts, length, min_words), "blocks")
        parts = (
            _answers(blocks, length, part, n_parts, n_buckets)
            for part in range(n_parts)
        )
        answers = reduce(
            DataFrame.unionByName, (materialize(part, "answers") for part in parts)
        )
        outlines = blocks.drop(*_WORDS)
        both = outlines.groupBy("block").cogroup(answers.groupBy("block"))
        runs = both.applyInArrow(per_block, packed_schema(_NAMED_RUN))
        return keep(runs, "dense-runs")


def by_document(runs: DataFrame) -> DataFrame:
    """Rows of single runs, in the form of `shared_runs`."""
    return runs.groupBy(*NAME).agg(F.collect_set(F.struct(*_GRID_RUN)).alias("runs"))


def screened_runs(
    runs: DataFrame,
    coded: DataFrame,
    n_words: int,
    min_words: int,
    min_similarity: float,
    n_wanted: int,
) -> DataFrame:
    """Each run that asks, with its first ``n_wanted`` promising ``sources`` in each of its cells.

    Where a run ``has_more``, the holders in that cell get a row as well.
    """
    n_cells = """run.height + if(run.usual, 0, run.usual_height)
        + if(run.asks, if(run.usual, run.usual_width, run.width - 1), 0)"""
    runs = runs.withColumn(
        "n_rows", F.expr(f"aggregate(runs, 0L, (n, run) -> n + {n_cells})")
    )
    n_documents, n_rows = runs.selectExpr(
        "count(*)", "coalesce(sum(n_rows), 0)"
    ).first()
    n_passes = count_passes(n_rows * (3 * min_words + _n_bytes(_BLOCK_RUN)), n_words)
    n_buckets = count_buckets(coded, n_rows // n_passes, _BUCKET_ROWS)
    texts = narrowed(coded, runs.select("doc"), n_documents).select(*NAME, "codes")
    texts = _padded(runs.join(texts, NAME), min_words)
    with scratch_step() as keep:
        texts = materialize(texts, "padded-texts")
        passes = (
            _surrounded(texts, min_words, k, n_passes, n_buckets)
            for k in range(n_passes)
        )
        screened = (_screened(each, min_similarity, n_wanted) for each in passes)
        return reduce(
            DataFrame.unionByName, (keep(each, "screened-runs") for each in screened)
        )


def _n_bytes(kinds: dict[str, type]) -> int:
    return sum(np.dtype(kind).itemsize for kind in kinds.values())


def _with_partners(packed: DataFrame, n_words: int) -> DataFrame:
    """Per document, its ``runs`` that ask an earlier document, or that a later one asks for.

    Most holders of copied text come after its original, which alone asks, and so serve no one.
    """
    n_buckets = count_buckets(packed, n_words, _BLOCK_WORDS)

    def paired(table: pa.Table) -> pa.Table:
        runs = gathered(table, _NAMED_RUN)
        runs = taken(runs, np.argsort(runs["seed"]))
        asking = np.where(runs["asks"], runs["doc"], np.iinfo(np.int64).min)
        last_asking = over_groups(np.maximum, asking, group_bounds(runs["seed"]))
        runs = taken(runs, runs["doc"] <= last_asking)
        bounds = group_bounds(runs["seed"])
        has_partner = np.zeros_like(runs["asks"])
        for name in NAME:
            lowest = over_groups(np.minimum, runs[name], bounds)
            has_partner |= lowest < over_groups(np.maximum, runs[name], bounds)
        runs = taken(runs, has_partner)
        documents = chained(*(runs[name].astype(np.uint64) for name in NAME))
        return pa.Table.from_batches([dealt(runs, documents, n_buckets)])

    def per_document(table: pa.Table) -> pa.Table:
        runs = gathered(table, _NAMED_RUN)
        runs = taken(runs, np.lexsort([runs[name] for name in ("at", *NAME)]))
        names = {name: runs.pop(name) for name in NAME}
        ends = group_bounds(*names.values()).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.record_batch(runs).to_struct_array())
        return pa.table({**taken(names, ends[:-1]), "runs": lists})

    kept = packed.groupBy("bucket").applyInArrow(paired, packed_schema(_NAMED_RUN))
    schema = f"doc long, variant int, runs array<struct<{_FIELDS}>>"
    return kept.groupBy("bucket").applyInArrow(per_document, schema)


def _blocks(texts: DataFrame, length: int, min_words: int) -> DataFrame:
    """A row for each slice of a ``block`` of texts, in which a small number says where a run is."""

    def in_one_row(batches: Batches) -> Batches:
        n_slices = n_texts = n_words = 0
        for block in in_slices(batches):
            if n_words >= _BLOCK_WORDS or n_texts >= _BLOCK_TEXTS:
                n_slices = n_texts = n_words = 0
            records = gathered(block, {**_TEXTS, "codes": np.uint32})
            sizes = records["n_words"]
            asks = records["asks"] = np.repeat(sizes >= min_words, sizes)
            for start, spans in zip(bounds_of(sizes), block["spans"].to_pylist()):
                for span in spans or []:
                    asks[start:][
                        span["first_word"] : span["last_word"] + 2 - length
                    ] = False
            hashes = run_hashes(records["codes"], slice(len(asks)), length)
            again = [hashes == np.roll(hashes, step) for step in range(1, length + 1)]
            records["loops"] = (n_words + np.flatnonzero(np.any(again, axis=0))).astype(
                np.int32
            )
            packed = {k: pack(v, bounds_of([len(v)])) for k, v in records.items()}
            place = {
                "slice": [n_slices],
                "first_text": [n_texts],
                "first_word": [n_words],
            }
            yield pa.record_batch(packed | place)
            n_slices = n_slices + 1
            n_texts = n_texts + len(sizes)
            n_words = n_words + len(asks)

    schema = ", ".join(f"{name} binary" for name in (*_TEXTS, *_WORDS, "loops"))
    schema += ", slice long, first_text long, first_word long"
    rows = texts.select(*_TEXTS, "codes", "spans").mapInArrow(in_one_row, schema)
    return rows.withColumn(
        "block", F.monotonically_increasing_id() - F.col("slice")
    ).drop("slice")


def _answers(
    blocks: DataFrame, length: int, part: int, n_parts: int, n_buckets: int
) -> DataFrame:
    """For one part of all seeds, where blocks have ``shared`` runs, and the runs to screen."""

    def dealt_runs(texts: pa.RecordBatch) -> pa.RecordBatch:
        runs = _runs(gathered(texts, _TEXTS | _WORDS), length, part, n_parts)
        runs["at"] += texts["first_word"][0].as_py()
        runs["text"] += texts["first_text"][0].as_py()
        return dealt(runs, runs["seed"], n_buckets)

    def deal(batches: Batches) -> Batches:
        slices = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        for block, its_slices in groupby(
            slices, lambda texts: texts["block"][0].as_py()
        ):
            for rows in merged(map(dealt_runs, its_slices)):
                columns = dict(zip(rows.schema.names, rows.columns))
                yield pa.record_batch({**columns, "block": pa.repeat(block, len(rows))})

    def answer(table: pa.Table) -> pa.Table:
        runs = gathered(table, _BLOCK_RUN)
        _, blocks = unpack(table["asks"].combine_chunks())
        order = repeated(runs["seed"])
        runs = taken(runs, order) | {"index": order}
        bounds = group_bounds(runs["seed"])

        def anywhere(holds: np.ndarray) -> np.ndarray:
            return np.repeat(np.diff(bounds_of(holds)[bounds]) > 0, np.diff(bounds))

        def changes(values: np.ndarray) -> np.ndarray:
            differs = values != np.roll(values, 1)
            differs[bounds[:-1]] = False
            return differs

        is_shared = anywhere(
            changes(runs["text"]) | changes(group_numbers(blocks)[order])
        )
        begins = anywhere(changes(runs["before"]) | (runs["before"] == 0))
        shared = np.sort(order[is_shared] << 32 | runs["at"][is_shared])
        places = pack(shared.astype(np.int32), np.searchsorted(shared >> 32, blocks))
        runs = _with_grids(taken(runs, is_shared & begins & anywhere(runs["asks"])))
        runs = taken(runs, np.argsort(runs["index"]))
        ends = np.searchsorted(runs["index"], blocks)
        packed = {name: pack(runs[name], ends) for name in _GRID_RUN}
        return pa.table({"block": table["block"], "shared": places, **packed})

    buckets = blocks.mapInArrow(
        deal, f"{packed_schema(_BLOCK_RUN)}, block long"
    ).groupBy("bucket")
    return buckets.applyInArrow(answer, packed_schema(["shared", *_GRID_RUN], "block"))


def _runs(block: Records, length: int, part: int, n_parts: int) -> Records:
    """A part of a block's runs. The word ``before`` one is 0 if no run from there stands for it."""
    codes = block["codes"]
    asks = block["asks"]
    bounds = bounds_of(block["n_words"])
    text_of = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint16), block["n_words"])
    hashes = run_hashes(codes, slice(len(codes)), length)
    # The bits above these choose the bucket.
    kept = (hashes.astype(np.uint32) >> 16) * n_parts >> 16 == part
    kept[ranges(np.maximum(bounds[:-1], bounds[1:] - length + 1), bounds[1:])[1]] = (
        False
    )
    at = np.flatnonzero(kept)
    runs = {"seed": hashes[at], "at": at.astype(np.int32)}
    follows = np.roll(asks, 1) | ~asks
    follows[bounds[bounds < len(codes)]] = False
    runs["before"] = (np.roll(codes, 1) * follows)[at].view(np.int32)
    runs |= {"asks": asks[at], "text": text_of[at]}
    # Where a run overlaps itself, as in "la la la", its first and last place stand for all.
    is_inner = np.zeros(len(at), bool)
    for step in range(1, length + 1):
        again = np.flatnonzero((hashes[step:] == hashes[:-step]) & kept[step:]) + step
        again = again[text_of[again] == text_of[again - step]]
        again = again[asks[again] == asks[again - step]]
        indexes = np.searchsorted(at, again)
        runs["before"][indexes] = 0
        is_inner[indexes[np.isin(again + step, again)]] = True
    return taken(runs, ~is_inner) if is_inner.any() else runs


def _with_grids(runs: Records) -> Records:
    """Add to runs, ordered by seed, whether they are ``usual`` and the sides of both grids."""
    bounds = group_bounds(runs["seed"])
    before = runs["before"].view(np.uint32)
    seeds = group_numbers(bounds)
    _, kinds, counts = np.unique(
        seeds << 32 | before, return_inverse=True, return_counts=True
    )
    n_alike = counts[kinds] * (before != 0)
    votes = n_alike << 32 | before
    usual = votes == over_groups(np.maximum, votes, bounds)
    usual &= n_alike**2 > _SPARED_PAIRS * np.diff(bounds)[seeds]

    def side(members: np.ndarray) -> np.ndarray:
        return np.ceil(np.diff(bounds_of(members)[bounds]) / _CELL_ROWS).astype(
            np.int32
        )[seeds]

    members = runs["asks"] & ~usual, np.ones_like(usual), runs["asks"] & usual, ~usual
    return {**runs, "usual": usual, **dict(zip(_SIDES, map(side, members)))}


def _padded(coded: DataFrame, min_words: int) -> DataFrame:
    @F.arrow_udf("binary")
    def padded_bytes(codes: pa.Array) -> pa.Array:
        texts = (
            np.frombuffer(text.as_buffer(), np.uint32).astype(np.uint8)
            for text in codes
        )
        return pa.array(
            (screening.padded(x.tobytes(), min_words) for x in texts), pa.binary()
        )

    return coded.withColumn("bytes", padded_bytes("codes")).drop("codes")


def _surrounded(
    texts: DataFrame, min_words: int, number: int, n_passes: int, n_buckets: int
) -> DataFrame:
    """The runs in the cells of one pass, packed, with the words ``around`` them."""

    def deal(batches: Batches) -> Batches:
        for batch in batches:
            words, bounds = unpack(batch["bytes"])
            text_of = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
            runs = {name: batch[name].to_numpy()[text_of] for name in NAME}
            runs |= gathered(
                pa.RecordBatch.from_struct_array(batch["runs"].flatten()), _GRID_RUN
            )
            for copies in _copies(runs):
                seeds = runs["seed"][copies["run"]]
                hashes = chained(seeds.view(np.uint64), copies["cell"].view(np.uint64))
                in_pass = hashes.astype(np.uint32) % n_passes == number
                copies = taken(copies, in_pass)
                chosen = copies.pop("run")
                starts = bounds[text_of[chosen]] + runs["at"][chosen]
                around = sliding_window_view(words, 3 * min_words)[starts]
                copies["around"] = around.view(f"V{3 * min_words}").ravel()
                yield dealt(taken(runs, chosen) | copies, hashes[in_pass], n_buckets)

    return texts.mapInArrow(lambda rows: merged(deal(rows)), packed_schema(_CELL_RUN))


def _copies(runs: Records) -> Iterator[Records]:
    """Each ``run`` with each ``cell`` where it ``asks`` or ``holds``, some at a time."""
    hashes = reduce(chained, (runs[name].astype(np.uint64) for name in (*NAME, "at")))
    ys, xs = hashes.view(np.uint32).reshape(-1, 2).T.astype(np.int64)
    usual = runs["usual"]
    grids = (
        (runs["height"], runs["width"], runs["asks"] & ~usual, np.ones_like(usual)),
        (runs["usual_height"], runs["usual_width"], runs["asks"] & usual, ~usual),
    )
    for part in portions(sum(runs[name] for name in _SIDES), 4 * _BUCKET_ROWS):
        copies = []
        for number, grid in enumerate(grids):
            height, width, asks, holds = (values[part] for values in grid)
            y = ys[part] % np.maximum(height, 1)
            x = xs[part] % np.maximum(width, 1)
            run, row = ranges(np.zeros_like(height), height * holds)
            cells = 2 * (row * width[run] + x[run]) + number
            copies.append(
                (part.start + run, cells, asks[run] & (row == y[run]), holds[run])
            )
            run, step = ranges((asks & holds).astype(np.int32), width * asks)
            cells = 2 * (y[run] * width[run] + (x[run] + step) % width[run]) + number
            copies.append((part.start + run, cells, asks[run], ~asks[run]))
        yield dict(
            zip(("run", "cell", "asks", "holds"), map(np.concatenate, zip(*copies)))
        )


def _screened(surrounded: DataFrame, min_similarity: float, n_wanted: int) -> DataFrame:
    def screen(table: pa.Table) -> pa.Table:
        runs, cell, place = gathered(table, _CELL_RUN), ["seed", "cell"], [*NAME, "at"]
        runs["around"] = runs["around"].reshape(len(runs["seed"]), -1)
        runs = taken(runs, np.lexsort([runs[name] for name in reversed(cell + place)]))
        cells, ranks = (
            group_numbers(group_bounds(*(runs[name] for name in names)))
            for names in (cell, cell + NAME)
        )
        own, others = screening.promising_pairs(
            runs["around"], ranks, cells, runs, min_similarity, n_wanted
        )
        n_sources = np.bincount(own, minlength=len(cells))
        has_more = n_sources == n_wanted
        kept = (n_sources > 0) | runs["holds"] & np.isin(cells, cells[has_more])
        sources = pa.StructArray.from_arrays(
            [runs[name][others] for name in place], place
        )
        sources = pa.ListArray.from_arrays(
            bounds_of(n_sources[kept]).astype(np.int32), sources
        )
        named = {name: runs[name][kept] for name in _NAMED_RUN}
        return pa.table({**named, "sources": sources, "has_more": has_more[kept]})

    sources = "sources array<struct<doc long, variant int, at int>>"
    schema = f"doc long, variant int, {_FIELDS}, {sources}, has_more boolean"
    return surrounded.groupBy("bucket").applyInArrow(screen, schema)
