"""Columns that a table brings along stay as they are, whatever they are called."""

import pytest
from pyspark.sql import functions as F

from factloom.llm.line_dedup import clean_lines
from factloom.llm.mixing import take_mix
from factloom.llm.ngram_join import keep_one_of_each_class
from factloom.llm.toxicity import drop_toxic
from factloom.llm.url_filter import filter_urls
from tests.llm.rows import documents, prose

NAMES = ["_row", "_copies", "_copy", "_toxicity", "_key", "_guess", "_found", "_kept", "aside0"]


def named(table, key):
    return table.withColumns({n: F.concat(F.lit(n), F.col(key).cast("string")) for n in NAMES})


def unchanged(result, key):
    rows = result.collect()
    return len(rows) > 0 and all(r[n] == f"{n}{r[key]}" for r in rows for n in NAMES)


@pytest.mark.parametrize("stage", [clean_lines, keep_one_of_each_class, take_mix, drop_toxic])
def test_stages_keep_extra_columns(spark, tmp_path, stage):
    docs = named(documents(spark, [prose(s, 40) for s in range(30)]), "doc_id")
    spark.range(30).selectExpr("id as doc_id", "1 as quality", "cast(id = 0 as int) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    result = stage(spark, docs, str(tmp_path))
    assert result.columns == docs.columns
    assert unchanged(result, "doc_id")


def test_url_verdicts_keep_extra_columns(spark):
    pages = named(spark.createDataFrame([(1, "http://a.example.com/en/x"), (2, None), (3, "https://b.org/")], "page_id long, url string"), "page_id")
    assert unchanged(filter_urls(pages), "page_id")
