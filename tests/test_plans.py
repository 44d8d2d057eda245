"""Physical-plan properties of the batch jobs."""

import re

from logbrook.plans import  text


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark, data_dir, *names):
    return [spark.read.parquet(f"{data_dir}/{name}.parquet") for name in names]


def test_top_k_is_bounded(spark, sf0001):
    plan = _plan(text.top_k_words_job(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
