"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [a + b for a in "bdfgklmnprstvz" for b in ("a", "e", "i", "o", "u", "é")]
_STOP_WORDS = ["the", "of", "and", "to", "in", "a", "is", "for"]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    *"key KEY_ key_rank spans copies copy score size row n_words words hash leader name".split(),
    *"fingerprint measures origin start doc variant".split(),
    "a.b",
    "two words",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long n-grams."""
    rng, words = random.Random(seed), []
    while len(words) < n_words:
        sentence = [
            (
                rng.choice(_STOP_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=3))
            )
            for _ in range(rng.randint(5, 14))
        ]
        sentence[0], sentence[-1] = sentence[0].capitalize(), sentence[-1] + "."
        words += sentence
    return " ".join(words[:n_words])


def perturb_text(text: str, seed: int, every: int) -> str:
    """Randomly replace, delete or insert a word in ``text`` once per ``every`` words."""
    rng, words = random.Random(seed), []
    for position, word in enumerate(text.split(), 1):
        new_word = f"edit{rng.randrange(10**6)}"
        words += (
            [word]
            if position % every
            else rng.choice([[new_word], [], [word, new_word]])
        )
    return " ".join(words)


# Covers nulls in every column, duplicate rows and IDs, and empty, unusual or very long texts.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c ", None),
    (4, "One", "b"),
    (
        5,
        "ÉCOLE İstanbul K\u212a no\u00a0break\u2003wide \x1c\x85 😀 漢字 e\u0301\x00nul",
        "É",
    ),
    (6, "a <|endoftext|> b <s> </s> <unk>  it's  \n\n  x \u00a0 y ", "b"),
    (7, generate_text(7, 80), "a"),
    (7, generate_text(7, 80), "a"),
    (7, generate_text(8, 70), "b"),
    (None, generate_text(9, 60), "b"),
    (None, None, None),
    (-(2**63), generate_text(10, 30), ""),
    (2**63 - 2, generate_text(11, 60_000), "a"),
    (12, "x" * 100_000, "b"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    columns = [[(*row, "web")[i] for row in rows] for i in range(3)]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(pa.table(columns, schema=schema)).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a constant column to ``docs`` for each name in `CONFLICTING_COLUMNS`."""
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns are preserved, and return the (doc_id, text) rows."""
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows((row.doc_id, row.text) for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Rows sorted as `tests.comparing.rows_of` sorts them."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_on_whitespace(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE) if lower else text or "",
    )


def split_normalized_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace and punctuation."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan sends rows to Python workers."""
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
