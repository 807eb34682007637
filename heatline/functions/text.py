"""Word tokenization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words_of_line(line: Column) -> Column:
    """Split on spaces (U+0020) and drop empty tokens. Tabs and punctuation are not delimiters."""
    return F.array_remove(F.split(line, " "), "")


def words_of_text(text: Column) -> Column:
    """Split multiline text into words, treating CR and LF as additional delimiters."""
    for line_break in ("\r", "\n"):
        text = F.replace(text, F.lit(line_break), F.lit(" "))
    return words_of_line(text)
