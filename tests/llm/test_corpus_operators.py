"""Mixing, boilerplate lines, packing and toxicity on small documents."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from factloom.llm.line_dedup import clean_lines, remove_boilerplate, spread_lines
from factloom.llm.mixing import mix_documents, mixing_targets, source_weights, take_mix
from factloom.llm.packing import pack_documents
from factloom.llm.toxicity import fit_toxicity, score_toxicity, swapper
from tests.llm.rows import SCHEMA, documents, odd_documents, prose


def test_targets_stop_at_the_limit_and_share_the_rest():
    sizes = {"a": 10, "b": 1000, "c": 1000, None: 0}
    weights = source_weights(list(sizes))
    assert weights == {"a": 5, "b": 2, "c": 1, None: 5}
    targets = mixing_targets(sizes, weights, 1.5 * 2010, 2)
    assert targets["a"] == 20 and targets["b"] == pytest.approx((1.5 * 2010 - 20) * 2 / 3) and targets[None] == 0
    assert sum(targets.values()) == pytest.approx(1.5 * 2010)


def test_mix_meets_targets_and_reruns_agree(spark):
    docs = documents(spark, [prose(s, 5 + s * s % 300) for s in range(400)], [f"s{s % 3 if s % 2 else 0}" for s in range(400)])
    rows = mix_documents(docs).collect()
    taken, target, shortest = Counter(), {}, {}
    for r in rows:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        shortest[r["source"]] = min(r["size"], shortest.get(r["source"], 999))
        assert 0 <= r["copies"] <= 2
    assert all(abs(taken[s] - target[s]) <= shortest[s] + 10 for s in target)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_documents(docs.repartition(3)).collect()))


def test_mix_of_odd_and_no_documents(spark):
    odd = odd_documents(spark)
    mixed = mix_documents(odd)
    assert mixed.selectExpr("sum(rows)").first()[0] == 9
    assert {r["size"] for r in mixed.where("doc_id in (1, 2)").collect()} == {0}
    assert take_mix(spark, odd, "").columns == odd.columns
    copies = {r["doc_id"]: r["copies"] * r["rows"] for r in mixed.where("doc_id is not null").collect()}
    assert {i: n for i, n in copies.items() if n} == Counter(r["doc_id"] for r in take_mix(spark, odd, "").where("doc_id is not null").collect())
    assert take_mix(spark, spark.createDataFrame([], SCHEMA), "").count() == 0


def test_lines_on_many_sites_go(spark):
    texts = [f"{prose(s, 30)}\n Accept all cookies now \n\n{prose(100 + s, 30)}" + ("\nFollow us on every site" if s < 9 else "") for s in range(12)]
    rows = {r["doc_id"]: r for r in remove_boilerplate(documents(spark, texts, [f"site{s}" for s in range(12)]), min_sites=10).collect()}
    assert rows[0]["text"] == f"{prose(0, 30)}\n\n{prose(100, 30)}\nFollow us on every site"
    assert {r["lines_removed"] for r in rows.values()} == {1}


def test_passages_go_where_one_site_holds_much_of_the_table(spark):
    passage = prose(900, 60)
    texts = [f"{prose(s, 100)}\n{passage}" if s < 15 else prose(s, 100) for s in range(60)]
    sites = [f"site{s % 7 if s < 7 else 0}" if s < 15 else f"site{s % 20}" for s in range(60)]
    rows = {r["doc_id"]: r["text"] for r in remove_boilerplate(documents(spark, texts, sites)).collect()}
    assert rows == {s: prose(s, 100) for s in range(60)}


def test_spread_is_exact_near_the_threshold(spark):
    pairs = [(line, site) for line in range(1, 60) for site in range(line)] * 2
    assert sorted(r["line"] for r in spread_lines(spark.createDataFrame(pairs, "line long, site long"), 30).collect()) == list(range(30, 60))


def test_pages_of_mostly_boilerplate_are_cleaned(spark):
    shared = prose(901, 60)
    texts = [f"{shared}\n{prose(s, 40)}" for s in range(12)]
    rows = {r["doc_id"]: r["text"] for r in remove_boilerplate(documents(spark, texts, [f"site{s}" for s in range(12)])).collect()}
    assert rows == {s: prose(s, 40) for s in range(12)}


def test_copies_of_a_page_and_odd_rows_stay(spark):
    copies = documents(spark, [prose(1, 50) + "\n" + prose(2, 50)] * 12, [f"site{s}" for s in range(12)])
    assert {r["lines_removed"] for r in remove_boilerplate(copies).collect()} == {0}
    odd = odd_documents(spark)
    key = lambda df: sorted(map(str, df.collect()))
    assert key(clean_lines(spark, odd, "")) == key(odd)
    assert clean_lines(spark, odd.limit(0), "").count() == 0


def test_packed_pieces_give_back_every_document(spark):
    texts = [None, "", "a<|endoftext|>b", "   \n\n  x   ", "it's 12 o'clock été \U0001f600", *[prose(s, 1 + 37 * s % 900) for s in range(60)], "word " * 3_000, " " * 2_000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(documents(spark, texts).repartition(5), length=256).toPandas().sort_values(["doc_id", "start"])
    for doc_id, rows in pieces.groupby("doc_id"):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.concatenate(rows["ids"].tolist()).tolist() == ids
        assert (rows["start"] == rows["length"].cumsum() - rows["length"]).all() and (rows["doc_tokens"] == len(ids)).all()
        assert rows["ids_crc32"].tolist() == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in rows["ids"]]
    pieces = pieces.sort_values(["sequence_id", "offset"])
    place = pieces["sequence_id"] * 256 + pieces["offset"]
    assert (place == pieces["length"].cumsum() - pieces["length"]).all() and pieces["doc_id"].nunique() == len(texts)
    assert pack_documents(documents(spark, texts).limit(0)).count() == 0


# Made-up insults for the test.
INSULTS = ("blorgface", "snivelwort", "grumblepig")


def test_toxicity_on_held_out_texts_and_swapped_terms(spark):
    texts = []
    for s in range(600):
        words = prose(s, 40).split()
        if s % 4 == 0:
            words[s % 40] = INSULTS[s % 3] + ("s" if s % 5 else "")
        if s % 4 == 0 and s % 8 or s % 97 == 0:
            words[(s + 7) % 40] = "muslims"
        if s % 11 == 1:
            words[(s + 7) % 40] = "christians"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    neutral = documents(spark, [prose(900, 40) + " muslims", prose(900, 40), None, ""])
    gaps = []
    for fairness in (0.0, 10.0):
        model = fit_toxicity(docs, labels, fairness=fairness)
        scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs.where("doc_id >= 400"), model).collect()}
        assert np.mean([(scores[i] >= 0.3) == (i % 4 == 0) for i in scores]) > 0.95
        mention, plain, null, empty = (r["toxicity"] for r in score_toxicity(neutral, model).orderBy("doc_id").collect())
        assert null == empty < 0.3
        gaps.append(mention - plain)
    assert gaps[1] < gaps[0] / 2
    assert swapper([("women", "men")])("Women and men") == "men and women"


def test_toxicity_without_labels(spark):
    docs = odd_documents(spark)
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["toxicity"] < 0.01 for r in score_toxicity(docs, model).collect()} == {True}


def test_a_repeated_id_is_one_labelled_text(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr("factloom.llm.toxicity.fit_weights", lambda toxic, *_, **__: sizes.append(len(toxic)))
    docs = documents(spark, [prose(s, 20) for s in range(60)]).selectExpr("if(doc_id < 40, 0, doc_id) as doc_id", "text")
    fit_toxicity(docs, spark.createDataFrame([(0, 1), (50, 0), (51, 1)], "doc_id long, toxic int"))
    assert sizes == [3]
