"""Word count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatline.jobs import words as jobs
from heatline.operators.words import compute_running_word_counts, get_top_words
from heatline.plans.shared_sql import ARRIVAL_MS, WORDS, floor_to_interval
from heatline.scratch import new_scratch_dir
from heatline.sources.tables import read_table, repartition_for_parallelism
from heatline.streaming.replay import replay

TOP_WORDS_LIMIT = 1_000

FILE_WORD_TOTALS_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \r\n]')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines to a directory of text files and count each word in those files."""
    scratch_dir = new_scratch_dir(spark, "word-count")
    read_table(spark, data_dir, "text_lines").select("line").write.text(
        f"{scratch_dir}/text"
    )
    return jobs.count_words_in_files(
        spark, f"{scratch_dir}/text", f"{scratch_dir}/totals"
    )


WORD_TOTALS_SQL = f"WITH {WORDS} SELECT word, count(*) AS n FROM words GROUP BY word"


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's count after the last micro-batch of the text stream."""
    return replay(read_table(spark, data_dir, "text_lines"), jobs.track_word_totals)


ROLLING_WORD_TOTALS_SQL = f"""
WITH {WORDS}
SELECT seq, word_index::INTEGER AS word_index, word,
    row_number() OVER (PARTITION BY word ORDER BY seq, word_index) AS n
FROM words
"""


def rolling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count at each occurrence of a word."""
    return compute_running_word_counts(read_table(spark, data_dir, "text_lines"))


def rolling_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count emitted by the stream at each occurrence of a word."""
    return replay(
        read_table(spark, data_dir, "text_lines"), jobs.track_word_occurrences
    )


WORDS_PER_MINUTE_SQL = f"""
WITH {WORDS}
SELECT {floor_to_interval(ARRIVAL_MS, 60_000)} AS start_ms, word, count(*) AS n FROM words GROUP BY ALL
"""


def word_window_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per one-minute arrival-time window."""
    return replay(
        read_table(spark, data_dir, "text_lines"), jobs.track_words_per_window
    )


TOP_WORDS_SQL = f"""
WITH counts AS (
    SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_documents
    FROM (SELECT doc_id, unnest(regexp_split_to_array(text, '[ \\r\\n]')) AS word FROM documents)
    WHERE word <> '' GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS place, word, n, n_documents
FROM counts QUALIFY place <= {TOP_WORDS_LIMIT}
"""


def document_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent words across all documents."""
    texts = read_table(spark, data_dir, "documents").select("text")
    return get_top_words(repartition_for_parallelism(texts), TOP_WORDS_LIMIT)


def approx_frequent_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for all words making up at least 0.2% of the stream, and none below 0.1%."""
    return replay(read_table(spark, data_dir, "text_lines"), jobs.track_frequent_words)
