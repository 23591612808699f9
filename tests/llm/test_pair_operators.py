"""Similar texts and fingerprints, compared with every pair."""

from __future__ import annotations

import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
from factloom.llm import ngram_join
from factloom.llm.graphs import connected_components
from factloom.llm.groups import likely_members
from factloom.llm.ngram_join import choose_bands, keep_one_of_each_class, ngram_classes
from tests.llm.rows import SCHEMA, documents, odd_documents, prose


def grams(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def variants(seed, count, words, changes):
    """A text and copies of it in which some words are replaced."""
    rng, first = random.Random(seed), prose(seed, words).split()
    found = [" ".join(first)]
    for k in range(count):
        copy = list(first)
        for _ in range(rng.randint(0, changes)):
            copy[rng.randrange(words)] = f"changed{k}"
        found.append(" ".join(copy))
    return found


def test_connected_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    random.Random(1).shuffle(chain)
    edges = spark.createDataFrame(chain + [(5, k) for k in range(6, 20)] + [(3, 3), (40, 41), (41, 40)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 20)} | {40: 40, 41: 40}


def test_ngram_classes_equal_those_of_all_pairs(spark):
    texts = variants(1, 40, 120, 4) + variants(2, 10, 60, 3) + [prose(s, 80) for s in range(10, 40)] + ["short text", "Short, TEXT!", "other text"]
    sets = [grams(t) for t in texts]
    linked = {(a, b) for a, b in combinations(range(len(texts)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    different = [len({sets[b if a == i else a] for a, b in linked if i in (a, b)} - {sets[i]}) for i in range(len(texts))]
    found = {r["doc_id"]: r for r in ngram_classes(documents(spark, texts)).collect()}
    assert [found[i]["class_id"] for i in range(len(texts))] == group
    assert [found[i]["links"] for i in range(len(texts))] == different


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    texts = variants(3, 60, 200, 1)
    whole = sorted(map(tuple, ngram_classes(documents(spark, texts)).collect()))
    monkeypatch.setattr("factloom.llm.groups.BLOCK_MEMBERS", 7)
    assert sorted(map(tuple, ngram_classes(documents(spark, texts)).collect())) == whole


def test_pages_of_one_template_form_no_group(spark, monkeypatch):
    """Half of each page is shared: many bands are, but few pairs are compared and none grouped."""
    compared, grouped = [], []
    blocks, cut = ngram_join.compared_blocks, ngram_join.cut_groups
    monkeypatch.setattr(ngram_join, "compared_blocks", lambda banded, *rest: compared.append(
        banded.groupBy("band").count().selectExpr("sum(count * (count - 1) / 2)").first()[0] or 0) or blocks(banded, *rest))
    monkeypatch.setattr(ngram_join, "cut_groups", lambda members: grouped.append(members.count()) or cut(members))
    monkeypatch.setattr(ngram_join, "CROWD", 16)
    template = prose(1, 60)
    for pages in (1500, 6000):
        found = ngram_classes(documents(spark, [f"{template} {prose(10 + s, 60)}" for s in range(pages)]))
        assert found.where("links > 0 or class_id <> doc_id").count() == 0
    assert grouped == [0, 0]
    assert compared[1] < 8 * max(compared[0], pages)


def test_split_bands_lose_no_link(spark, monkeypatch):
    template = prose(2, 60)
    texts = [f"{template} {t}" for s in range(150) for t in variants(20 + s, 1, 60, 3)] + variants(5, 60, 150, 3)
    whole = sorted(map(tuple, ngram_classes(documents(spark, texts)).collect()))
    monkeypatch.setattr(ngram_join, "CROWD", 8)
    assert sorted(map(tuple, ngram_classes(documents(spark, texts)).collect())) == whole


def test_marked_rows_hold_all_members(spark):
    rows = spark.range(100_000).selectExpr("id - 50000 as row", "'x' as text")
    members = rows.where("row % 50 = 0").select("row")
    found = likely_members(rows, members, "row")
    assert found.columns == rows.columns and found.join(members, "row").count() == 2_000 and found.count() < 2_100
    assert likely_members(rows, members.limit(0), "row").count() == 0


def test_one_document_of_each_class_stays(spark):
    odd = odd_documents(spark)
    kept = keep_one_of_each_class(spark, odd, "")
    assert kept.columns == odd.columns
    # Texts without words are one class, and so are the repeated rows.
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect() if r["doc_id"]) == [(False, i) for i in (1, 3, 4, 5, 7)]
    assert keep_one_of_each_class(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_different_texts_without_or_with_equal_ids_stay(spark):
    rows = [(i, prose(s, 50), "en", "a", 1, "x", 1) for s, i in enumerate((None, None, 4, 4, 5))]
    kept = keep_one_of_each_class(spark, spark.createDataFrame([*rows, rows[0]], SCHEMA), "")
    assert sorted(r["text"] for r in kept.collect()) == sorted(r[1] for r in rows)


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.99), (0.5, 0.9), (0.95, 0.999)):
        bands, rows = choose_bands(threshold, recall)
        assert 1 - (1 - threshold**rows) ** bands >= recall and bands * rows <= 128
