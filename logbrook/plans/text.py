"""Word counts and other jobs over free text lines (``value`` column).

A word is a maximal run of non-white-space characters kept as written, so
'Spark' and 'spark' differ and a stand-alone ',' is a word.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logbrook.functions.text import has_visible_char, tokens
from logbrook.session import read_table, run_dir

# Stand-alone symbols dropped by the symbol-free word count.
STOP_SYMBOLS = [",", ".", "!", "#", "$", "%"]


def nonblank(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines holding at least one visible character, unchanged."""
    return lines.where(has_visible_char(col))


def explode_tokens(lines: DataFrame, col: str = "value", name: str = "word") -> DataFrame:
    """One row per word of every line."""
    return lines.select(F.explode(tokens(col)).alias(name))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """word, count over all lines."""
    return explode_tokens(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL_TEXT = """
SELECT word AS value, count(*) AS total
FROM (SELECT explode(regexp_extract_all(value, :pattern, 0)) AS word FROM {view})
GROUP BY word
"""


def word_count_sql(spark: SparkSession, lines: DataFrame, view: str = "text_lines_view") -> DataFrame:
    """The word count as SQL text over a registered view: value, total."""
    lines.createOrReplaceTempView(view)
    return spark.sql(WORD_COUNT_SQL_TEXT.format(view=view), args={"pattern": r"\S+"})


def top_k_words(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent words; ties by word in code-point order."""
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def word_count_without(lines: DataFrame, stop: list[str] = STOP_SYMBOLS,
                       col: str = "value") -> tuple[DataFrame, Observation]:
    """Word count without words equal to a stop symbol, and the number dropped.

    The dropped count is observed during the same pass (``obs.get['dropped']``
    after the first action). 'hive,' is not equal to ',' and stays.
    """
    words = explode_tokens(lines, col)
    obs = Observation("stop_symbols")
    is_stop = F.col("word").isin(stop)
    counted = words.observe(obs, F.count_if(is_stop).alias("dropped"))
    return counted.where(~is_stop).groupBy("word").agg(F.count(F.lit(1)).alias("count")), obs


def as_text_lines(counts: DataFrame) -> DataFrame:
    """'(word,count)' lines."""
    return counts.select(F.format_string("(%s,%d)", "word", "count").alias("value"))


# ---------------------------------------------------------------- jobs

def _lines(spark, data_dir):
    return read_table(spark, data_dir, "text_lines")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space-separated word."""
    return word_count(_lines(spark, data_dir))


def word_count_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word count as SQL text over a registered view (value, total)."""
    return word_count_sql(spark, _lines(spark, data_dir))


def top_k_words_job(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent words."""
    return top_k_words(word_count(_lines(spark, data_dir)), k)


def nonblank_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with at least one visible character, unchanged."""
    return nonblank(_lines(spark, data_dir))


def text_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per white-space-separated token."""
    return explode_tokens(_lines(spark, data_dir))


def word_count_without_symbols_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count without stand-alone punctuation symbols; logs how many were dropped.

    The counts of all words are written first, so the symbols are counted in the same pass.
    """
    counts, path = word_count(_lines(spark, data_dir)), run_dir(spark, "word_count_without_symbols")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    is_symbol = F.col("word").isin(STOP_SYMBOLS)
    dropped = counts.where(is_symbol).agg(F.sum("count")).first()[0] or 0
    logging.getLogger(__name__).warning("%d %s dropped", dropped, "stand-alone symbols")
    return counts.where(~is_symbol)


def word_count_text_export_job(spark: SparkSession, data_dir: str, path: str | None = None,
                               run_id: str | None = None) -> DataFrame:
    """Write '(word,count)' lines to ``path-run_id`` and read the folder back."""
    from logbrook.sources.files import read_text, write_text_run

    base = run_dir(spark, "word_count_text")
    path = path or base + "/word_counts"
    run_id = run_id or base.rsplit("-", 1)[-1]
    target = write_text_run(as_text_lines(word_count(_lines(spark, data_dir))), path, run_id)
    return read_text(spark, target)


def word_count_cells_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Encode word counts as cells, hand them to the cell writer, return the cells written."""
    from logbrook.sources.cells import read_cells, to_cells, write_cells

    path = path or run_dir(spark, "word_cells") + "/cells"
    cells = to_cells(word_count(_lines(spark, data_dir)), key="word", family="info", columns=["count"])
    write_cells(cells, path)
    return read_cells(spark, path)


def word_cells_scan_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the word-count cells, then scan and decode them as text."""
    from logbrook.sources.cells import decode_cells, read_cells

    path = path or run_dir(spark, "word_cells") + "/cells"
    word_count_cells_job(spark, data_dir, path)
    return decode_cells(read_cells(spark, path))
