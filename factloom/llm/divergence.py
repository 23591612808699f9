"""How far the sources of each language differ in the words they use.

Each source's smoothed word rates are priced against those of every other source, and against the
language as a whole. A source uses most words equally often, so its words fall into few levels.
One-hot columns, one for each (source, level), tell which words have it; the product of this matrix
with its transpose counts the words for every two levels of every two sources. Prices depend on the
levels alone, so each joint table is priced once for all its words. The matrix is multiplied in
blocks of words, whose prices add up. All arithmetic is in integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.llm.graphs import bound_batches, saved

MIN_DOCUMENTS = 10
TOP_TERMS = 10
RATE = 1_000_000_000
# Word counts that a task holds before it passes them on, and entries of a product that it works out at once.
HELD_COUNTS = 400_000
PRODUCT_ENTRIES = 2_000_000
# Letters stay, with A-Z lower-cased, as do all bytes of characters beyond ASCII; everything else separates words.
_TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each term, and documents with it, by language and source; an empty term stands for the source itself."""
    def passed_on() -> pd.DataFrame:
        rows = [(lang, source, t.decode("utf-8", "replace"), n, with_term[lang, source][t]) for (lang, source), found in counts.items() for t, n in found.items()]
        return pd.DataFrame(rows, columns=["lang", "source", "term", "count", "docs"])

    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    with_term: dict[tuple[str, str], Counter] = defaultdict(Counter)
    held = 0
    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"], batch["source"], strict=True):
            terms = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()
            found, distinct = counts[lang or "", source or ""], set(terms)
            found[b""] += 0
            held -= len(found)
            found.update(terms)
            with_term[lang or "", source or ""].update(distinct)
            held += len(found)
            if held > HELD_COUNTS:
                yield passed_on()
                counts.clear()
                with_term.clear()
                held = 0
    yield passed_on()


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every term by language and source, and the documents with it: lang, source, term, count, docs.

    NULL texts, languages and sources count as empty. Each source of a language also has a row with an empty term.
    """
    bound_batches(docs.sparkSession)
    found = docs.select("text", "lang", "source").mapInPandas(_count_terms, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def rate(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed rate of a term in billionths, plus 1: exact for any counts."""
    c, n, v = (F.col(x) if isinstance(x, str) else x for x in (count, total, terms))
    # Three divisions by the total, each carrying its rest, stay within 64 bits.
    size, rest, found = n + 2 * v, c + 2, F.lit(0).cast("bigint")
    for _ in range(3):
        found, rest = found * 1000 + F.call_function("div", rest * 1000, size), F.pmod(rest * 1000, size)
    return found + 1


def price(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _price_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Prices between all sources of a language, summed over the words that this task has."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang", sort=False):
            absent = np.asarray(rows["absent"].iloc[0], np.int64)
            total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
            terms = rows[rows["places"].notna()]
            step = max(1, PRODUCT_ENTRIES // len(absent) ** 2)
            for start in range(0, len(terms), step):
                block = terms.iloc[start:start + step]
                rates = np.tile(absent, (len(block), 1))
                width = [len(x) for x in block["places"]]
                rates[np.repeat(np.arange(len(block)), width), np.concatenate(block["places"].tolist())] = np.concatenate(block["rates"].tolist())
                _add_prices(rates, total)
    for lang, total in sums.items():
        a, b = np.nonzero(~np.eye(len(total), dtype=bool))
        yield pd.DataFrame({"lang": lang, "a": a, "b": b, "value": (total + total.T)[a, b]})


def _add_prices(rates: np.ndarray, total: np.ndarray) -> None:
    """Add the prices of a block of words (rows) between each source (column) and those after it."""
    sources = rates.shape[1]
    # The one-hot matrix has a single 1 for each word and source: in the column of this source and level.
    levels, column = np.unique(rates + (np.arange(sources, dtype=np.int64) << 32), return_inverse=True)
    column = column.reshape(rates.shape)
    source, level = levels >> 32, levels & 0xFFFFFFFF
    for k in range(sources):
        # A block row of the product of the transpose with the matrix: its entries above 0, and their counts.
        entry, words = np.unique(column[:, k, None] * len(levels) + column[:, k + 1:], return_counts=True)
        a, b = np.divmod(entry, len(levels))
        p, q = level[a], level[b]
        np.add.at(total, (source[a], source[b]), words * ((p - q) * (p - q) // (p + q)))


def source_divergence(docs: DataFrame, *, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from the others, and by which terms it stands out.

    Returns lang, source, part, item, value and rank. Part ``pair`` has a row for every other source of the
    language, part ``term`` the ``top`` terms that the source uses more than the language does. Terms
    in fewer than ``min_documents`` documents of the language don't count.
    """
    counted = saved(term_counts(docs), "terms")
    kept = saved(counted.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("found"))
        .where(F.col("docs") >= min_documents), "kept")
    each = kept.select("lang", "term", "total", F.explode("found").alias("f")).select("lang", "term", "total", "f.*")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_words"))
    words = each.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = saved(counted.where("term = ''").select("lang", "source").join(words, ["lang", "source"], "left").join(langs, "lang", "left")
                   .na.fill(0, ["words", "terms", "lang_words"]).withColumn("place", place)
                   .withColumn("absent", F.when(F.col("terms") > 0, rate(F.lit(0).cast("bigint"), "words", "terms")).otherwise(1)), "sources")

    priced = each.join(groups, ["lang", "source"]).withColumn("p", rate("count", "words", "terms"))
    absent = groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "absent"))), lambda x: x["absent"]).alias("absent"))
    rows = priced.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("f")).join(absent, "lang")
    none = absent.select("lang", F.lit(None).cast("array<int>").alias("places"), F.lit(None).cast("array<long>").alias("rates"), "absent")
    sums = rows.select("lang", F.col("f.place").alias("places"), F.col("f.p").alias("rates"), "absent").union(none).mapInPandas(_price_pairs, "lang string, a int, b int, value long")
    names = groups.select("lang", F.col("place").alias("a"), "source")
    pairs = (sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).join(names, ["lang", "a"])
             .join(names.select("lang", F.col("a").alias("b"), F.col("source").alias("item")), ["lang", "b"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    q = rate("total", "lang_words", "terms")
    terms = (priced.withColumn("q", q).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                             price(F.col("p"), F.col("q")).alias("value")))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).union(terms.withColumn("rank", order).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of the documents table differ, by language."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
