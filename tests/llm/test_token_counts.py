"""Token counts merged from chunks match the counts from tokenizing each text in full."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from heatline.llm import queries
from heatline.llm.token_counts import count_tokens
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

SENTENCEPIECE_BPE = "piece_bpe_32k.model"


def expected_token_counts(rows, tokenizer_name):
    path = corpora.tokenizer_path(tokenizer_name)
    if tokenizer_name == SENTENCEPIECE_BPE:
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = Tokenizer.from_file(path)

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False)

    return sort_rows(
        (i, len((t or "").encode()), len(encode(t or ""))) for i, t, *_ in rows
    )


def awkward_text(seed):
    parts = [
        " ",
        "  ",
        "\n",
        "\n\n",
        " " * 40,
        "word",
        "'s",
        "1234567",
        "😀",
        "漢字",
        "𠜎",
        "e\u0301",
    ]
    parts += ["<|endoftext|>", "<s>", "▁", "-" * 30, "\t", "\r\n", "\u00a0", "The", "."]
    return "".join(random.Random(seed).choices(parts, k=600))


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_BPE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rows = list(enumerate([generate_text(1, 900), *map(awkward_text, range(25))]))
    counts = count_tokens(documents(spark, rows), name, chunk_size=300, overlap=64)
    actual = collect_sorted_rows(counts)
    assert [row[:3] for row in actual] == expected_token_counts(rows, name)
    assert min(n_chunks for *_, n_chunks in actual) > 1


def test_overlap_expands_until_it_contains_a_stable_boundary(spark):
    rows = [
        (1, generate_text(1, 400)),
        (2, f"{generate_text(2, 200)} {'a' * 150} {generate_text(3, 200)}"),
        (3, "a" * 999),
    ]
    actual = collect_sorted_rows(
        count_tokens(
            documents(spark, rows), SENTENCEPIECE_BPE, chunk_size=100, overlap=20
        )
    )
    assert [row[:3] for row in actual] == expected_token_counts(rows, SENTENCEPIECE_BPE)
    n_chunks_baseline, n_chunks_expanded, n_chunks_unsplit = (row[3] for row in actual)
    assert n_chunks_baseline > n_chunks_expanded > n_chunks_unsplit == 1


def test_edge_case_rows_are_counted_independently(spark):
    docs = corpora.with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    actual = collect_sorted_rows(
        count_tokens(docs, SENTENCEPIECE_BPE), "doc_id", "n_bytes", "n_tokens"
    )
    assert actual == expected_token_counts(EDGE_CASE_ROWS, SENTENCEPIECE_BPE)
    assert count_tokens(docs.limit(0), SENTENCEPIECE_BPE).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    actual = collect_sorted_rows(
        count_tokens(docs, SENTENCEPIECE_BPE), "doc_id", "n_bytes", "n_tokens"
    )
    assert actual == expected_token_counts([(1, "a\ufffdb")], SENTENCEPIECE_BPE)


def test_query_flags_documents_over_token_limit(spark, sample_dir):
    expected_counts = expected_token_counts(
        corpora.read_table_rows(sample_dir, "documents", "doc_id", "text"),
        SENTENCEPIECE_BPE,
    )
    actual = collect_sorted_rows(
        queries.token_counts(spark, sample_dir).drop("n_chunks")
    )
    assert actual == [(*row, row[2] > 4096) for row in expected_counts]
