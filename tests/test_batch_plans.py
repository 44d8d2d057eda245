from pyspark.sql import functions as F

from logbrook.operators.segment import segment
from logbrook.plans import  text, text_sql
from tests.conftest import assert_same_rows, duck, rows_of


def test_text_jobs_match_sql(spark, sf001):
    pairs = [
        (text.word_count_job, text_sql.WORD_COUNT_SQL),
        (text.word_count_sql_job, text_sql.WORD_COUNT_AS_VALUE_TOTAL_SQL),
        (text.top_k_words_job, text_sql.TOP_3_WORDS_SQL),
        (text.nonblank_lines_job, text_sql.NONBLANK_LINES_SQL),
        (text.text_tokens_job, text_sql.TOKENS_SQL),
        (text.word_count_without_symbols_job, text_sql.WORD_COUNT_WITHOUT_SYMBOLS_SQL),
        (text.word_count_text_export_job, text_sql.WORD_COUNT_LINES_SQL),
        (text.word_count_cells_job, text_sql.WORD_CELLS_SQL),
        (text.word_cells_scan_job, text_sql.DECODED_WORD_CELLS_SQL),
    ]
    for job, sql in pairs:
        assert_same_rows(rows_of(job(spark, sf001)), duck(sql, sf001))


def test_word_count_known_answer(spark):
    lines = spark.createDataFrame(
        [("hadoop spark hive  spark",), ("\tspark hive, hive",), ("   ",), ("",), (None,), ("Spark , !",)], "value string"
    )
    got = {r.word: r["count"] for r in text.word_count(lines).collect()}
    assert got == {"hadoop": 1, "spark": 3, "hive": 2, "hive,": 1, "Spark": 1, ",": 1, "!": 1}
    counts, obs = text.word_count_without(lines)
    got = {r.word: r["count"] for r in counts.collect()}
    assert "," not in got and "!" not in got and got["hive,"] == 1
    assert obs.get["dropped"] == 2
    assert [r.word for r in text.top_k_words(text.word_count(lines), 2).collect()] == ["spark", "hive"]


def test_segmentation_rules(spark):
    dictionary = spark.createDataFrame([("ab",), ("abc",), ("星山",), ("cd",)], "term string")
    texts = spark.createDataFrame(
        [("abcd",), ("xabcz9",), ("星山雨",), ("a-b",), ("ab cd",), ("zzcd",), ("q",)], "text string"
    ).withColumn("weight", F.lit(1))
    got = {}
    for r in segment(texts, dictionary).collect():
        got.setdefault(r.text, []).append(r.token)
    assert got["abcd"] == ["abc", "d"]
    assert got["xabcz9"] == ["x", "abc", "z9"]
    assert got["星山雨"] == ["星山", "雨"]
    assert got["a-b"] == ["a", "-", "b"]
    assert got["ab cd"] == ["ab", "cd"]
    assert got["zzcd"] == ["zz", "cd"]
    assert got["q"] == ["q"]
