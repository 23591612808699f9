"""From raw documents to packed training sequences, stage by stage.

Toxic documents go first, then lines that stand on many sites, then all but one document of each
class of near duplicates. What is left is mixed by source and packed into token sequences. Every
stage's result is written to the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factloom.llm.graphs import saved
from factloom.llm.line_dedup import clean_lines
from factloom.llm.mixing import take_mix
from factloom.llm.ngram_join import keep_one_of_each_class
from factloom.llm.packing import pack_corpus
from factloom.llm.toxicity import drop_toxic

STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", clean_lines),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("mixing sources to target weights", take_mix),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents table in ``sf_dir``, which also holds the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return docs
