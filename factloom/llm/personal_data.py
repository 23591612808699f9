"""Finding personal data: known forms, and identifiers found through the words before them.

Addresses of mail and machines, card numbers and phone numbers are found by their form. The two
words before each of them are a lexical pattern, such as "call me at". A pattern counts as
reliable if most of what follows it anywhere in the corpus is a known identifier; other tokens
with digits that follow reliable patterns become known themselves, which can make further patterns
reliable. This is repeated a few times over the graph of patterns and identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.graphs import bound_batches, saved
from factloom.llm.text_arrays import mix, slices, words_of

KINDS = ("email", "ip", "card", "phone", "id")
FILTER_BITS = 22
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts where a run of digits does; looking back keeps a long run from being tried at each digit.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^\s\"'(<\[{=:,;])[A-Za-z0-9][A-Za-z0-9_/.-]*[A-Za-z0-9]")
_DIGITS = re.compile(r"[0-9](?<![0-9][0-9])")
_BEFORE = 200


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known forms as kind (its place in ``KINDS``), start and end, in that order."""
    found = [(0, *span) for span in _emails(text)]
    if not _DIGITS.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def other_tokens(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Tokens of five or more characters, three of them digits, that don't overlap known spans."""
    found, end = [], 0
    taken = sorted((a, b) for _, a, b in known)
    for digit in _DIGITS.finditer(text):
        if digit.start() < end:
            continue
        start = digit.start()
        while start > end and not text[start - 1].isspace() and text[start - 1] not in "\"'(<[{=:,;":
            start -= 1
        m = _TOKEN.match(text, start)
        end = max(digit.end(), m.end() if m else 0)
        if m and end - start >= 5 and sum(c.isdigit() for c in m[0]) >= 3:
            found.append((4, start, end))
    i, apart = 0, []
    for span in found:
        while i < len(taken) and taken[i][1] <= span[1]:
            i += 1
        if i == len(taken) or taken[i][0] >= span[2]:
            apart.append(span)
    return apart


def _pair_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _patterns(snippets: list[str]) -> list[int | None]:
    """A hash of the last two words of each snippet, None where there are fewer."""
    words = words_of(snippets)
    last = np.searchsorted(words.text, np.arange(len(snippets)), "right") - 1
    pairs = np.append(_pair_hashes(words.hashes()), np.uint64(0)).view(np.int64) if len(words.text) > 1 else np.zeros(1, np.int64)
    count = np.bincount(words.text, minlength=len(snippets))
    return [int(pairs[i - 1]) if n >= 2 else None for i, n in zip(last, count, strict=True)]


def _read_entities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t or "" for t in batch["text"]]
        known = [known_forms(t) for t in texts]
        every = [k + other_tokens(t, k) if _DIGITS.search(t) else k for t, k in zip(texts, known, strict=True)]
        patterns = iter(_patterns([t[max(0, a - _BEFORE):a] for t, spans in zip(texts, every, strict=True) for _, a, _ in spans]))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "row": batch["row"], "entities": [
            [{"rank": k, "start": a, "end": b, "value": t[a:b].lower(), "pattern": next(patterns)} for k, a, b in spans]
            for t, spans in zip(texts, every, strict=True)]})


def _count_patterns(marked: np.ndarray):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                words = words_of(texts[part])
                if len(words.text) < 3:
                    continue
                # The last two words of a text have nothing after them.
                pairs = _pair_hashes(words.hashes())[:-1][words.text[2:] == words.text[:-2]]
                found, counts = np.unique(pairs[marked[pairs >> np.uint64(64 - FILTER_BITS)]], return_counts=True)
                yield pd.DataFrame({"pattern": found.view(np.int64), "seen": counts})
    return read


def find_personal_data(docs: DataFrame, *, min_support: int = 3, min_confidence: float = 0.6, rounds: int = 3) -> DataFrame:
    """The personal data in each text: doc_id, base, added; arrays of structs rank, start, end.

    rank is the place of a span's kind in ``KINDS``; base holds the known forms and added the
    identifiers found through patterns, both sorted by kind, then start. A pattern needs
    ``min_support`` different identifiers and, over all texts, at least ``min_confidence`` of what
    follows it must be known. A NULL text is empty.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = saved(texts.mapInPandas(_read_entities, "doc_id long, row long, entities array<struct<rank:int,start:int,end:int,value:string,pattern:long>>"), "entities")
    links = (found.select(F.explode("entities").alias("e")).where("e.pattern is not null")
             .groupBy("e.pattern", F.xxhash64("e.value").alias("value")).agg(F.min("e.rank").alias("rank"), F.count("*").alias("times")))
    common = links.groupBy("pattern").count().where(F.col("count") >= min_support).select("pattern")
    links = saved(links.join(common, "pattern"), "pattern-links")

    # Patterns are counted in all texts; a table of fixed size tells most others apart before that.
    marked = np.zeros(1 << FILTER_BITS, bool)
    marked[links.select(F.shiftrightunsigned("pattern", 64 - FILTER_BITS).cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy(int)] = True
    seen = texts.select("text").mapInPandas(_count_patterns(marked), "pattern long, seen long").groupBy("pattern").agg(F.sum("seen").alias("seen"))
    graph = saved(links.join(seen, "pattern"), "pattern-graph")

    known = graph.where(F.col("rank") < KINDS.index("id")).select("value").distinct()
    for _ in range(rounds):
        reliable = (graph.join(known, "value").groupBy("pattern").agg(F.count("*").alias("values"), F.sum("times").alias("times"), F.max("seen").alias("seen"))
                    .where((F.col("values") >= min_support) & (F.col("times") >= min_confidence * F.col("seen"))).select("pattern"))
        reliable = saved(reliable, "patterns")
        known = saved(known.union(graph.join(reliable, "pattern").select("value")).distinct(), "identifiers")

    spans = lambda keep: F.array_sort(F.transform(F.filter("entities", keep), lambda e: F.struct(e["rank"].alias("rank"), e["start"].alias("start"), e["end"].alias("end"))))
    new = (found.select("row", F.explode(F.filter("entities", lambda e: e["rank"] == KINDS.index("id"))).alias("e"))
           .join(reliable.withColumnRenamed("pattern", "_pattern"), F.col("e.pattern") == F.col("_pattern"))
           .groupBy("row").agg(F.array_sort(F.collect_set(F.struct("e.rank", "e.start", "e.end"))).alias("added")))
    return (found.join(new, "row", "left").select("doc_id", spans(lambda e: e["rank"] < KINDS.index("id")).alias("base"),
                                                  F.coalesce("added", F.expr("cast(array() as array<struct<rank:int,start:int,end:int>>)")).alias("added")))


def joined_spans(spans: Column) -> Column:
    """Spans as text, kind:start:end, comma-joined in the array's order."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the known forms, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")
    return found.select("doc_id", *map(count, range(4)), F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
                        joined_spans(F.concat("base", "added")).alias("spans"))
