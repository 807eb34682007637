"""The token store round-trips the tokenizer's exact token IDs for each document."""

import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from heatline.llm import queries, token_shards
from heatline.llm.block_encoding import BlockEncoder
from heatline.llm.seekable import CorruptFileError, FrameReader
from heatline.llm.token_shards import read_token_store, write_token_store
from heatline.llm.tokenizer_files import JsonEncoder
from heatline.sinks.tables import write_table
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

BYTE_BPE = "byte_bpe_50k.json"


def expected_token_bytes(texts, tokenizer_name=BYTE_BPE, end_id=2, dtype="<u4"):
    tokenizer = Tokenizer.from_file(corpora.tokenizer_path(tokenizer_name))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, end_id], dtype).tobytes() for ids in encoded]


@pytest.mark.parametrize(
    "name, end_id", [(BYTE_BPE, 2), (BYTE_BPE, 70_000), ("word_bpe_49k.json", 2)]
)
def test_block_encoder_matches_tokenizer_ids(name, end_id):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\ufeff",
    ]
    non_whitespace = "a bc 's ' 12 ! é © € 😀 漢 <|endoftext|> \x00 \x7f".split(" ")
    parts = whitespace + [" "] * 30 + non_whitespace * 2
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    with open(corpora.tokenizer_path(name), "rb") as file:
        encoder = BlockEncoder(JsonEncoder(file.read()), end_id)
    assert encoder.cuts_at_spaces == (name == BYTE_BPE)
    for block in (texts, [""], ["one"], [" one"], ["a ", "b"]):
        assert encoder.encode(pa.array(block)) == expected_token_bytes(
            block, name, end_id, encoder.dtype
        )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = EDGE_CASE_ROWS + [(20 + i, generate_text(i, 50), "a") for i in range(80)]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    manifest = write_token_store(
        docs, str(tmp_path / "a store"), BYTE_BPE, 2, shard_bytes=1000
    )
    stored = (
        read_token_store(spark, str(tmp_path / "a store")).orderBy("start").collect()
    )

    expected = zip(
        [row[0] for row in rows], expected_token_bytes(row[1] for row in rows)
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(expected)
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    shards = sorted((tmp_path / "a store" / "shards").iterdir())
    assert len(shards) == manifest.count() > 8
    compressed = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        r.ids for r in stored
    )


def test_reads_only_requested_frames_and_detects_corruption(spark, tmp_path):
    rows = [(i, generate_text(i, 10)) for i in range(5)]
    store_path = tmp_path / "store"
    write_token_store(documents(spark, rows), str(store_path), BYTE_BPE, 2)
    first_shard = min((store_path / "shards").iterdir())
    # Simulate a corrupt first frame and an orphaned file from a failed task.
    corrupted = bytearray(first_shard.read_bytes())
    corrupted[20] ^= 1
    first_shard.write_bytes(corrupted)
    (store_path / "shards" / "00000000-00000-lost.zst").write_bytes(corrupted[:30])

    requested_ids = spark.createDataFrame([(3,), (3,), (9,)], "doc_id long")
    actual = collect_sorted_rows(
        read_token_store(spark, str(store_path), requested_ids), "doc_id", "ids"
    )
    assert actual == [(3, *expected_token_bytes([rows[3][1]]))]
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_store(spark, str(store_path)).collect()
    for truncated in (corrupted[:-1], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(bytes(truncated)))


def test_failed_write_can_be_retried_but_completed_store_cannot_be_overwritten(
    spark, tmp_path, monkeypatch
):
    def fail_on_manifest_write(df, path):
        if path.endswith("manifest"):
            raise OSError("disk full")
        return write_table(df, path)

    old_docs = documents(spark, [(1, "Old")])
    new_docs = documents(spark, [(2, "New")])
    store_path = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(token_shards, "write_table", fail_on_manifest_write)
        write_token_store(old_docs, store_path, BYTE_BPE, 2)
    write_token_store(new_docs, store_path, BYTE_BPE, 2)
    with pytest.raises(FileExistsError):
        write_token_store(old_docs, store_path, BYTE_BPE, 2)
    assert collect_sorted_rows(
        read_token_store(spark, store_path), "doc_id", "ids"
    ) == [(2, *expected_token_bytes(["New"]))]


def test_empty_input_produces_empty_store(spark):
    assert queries.store_and_digest(documents(spark, EDGE_CASE_ROWS).limit(0)).isEmpty()


def test_query_returns_token_offsets_counts_and_checksums(spark, sample_dir):
    rows = sorted(corpora.read_table_rows(sample_dir, "documents", "doc_id", "text"))
    encoded = expected_token_bytes(text for _, text in rows)
    offsets = accumulate((len(ids) // 4 for ids in encoded), initial=0)
    assert collect_sorted_rows(queries.token_store(spark, sample_dir)) == [
        (row[0], offset, len(ids) // 4, zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, encoded)
    ]
