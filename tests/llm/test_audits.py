"""SimHash components, the dataset manifest and source divergence, compared with plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from factloom.llm.divergence import source_divergence
from factloom.llm.merkle import folded, leaf_digest, manifest, veb_address
from factloom.llm.simhash import DISTANCE, linked_prints, ring, simhash_components
from tests.llm.rows import SCHEMA, documents, odd_documents, prose


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(runs)) if runs else 0


def plain_components(prints):
    """The first of the prints that links reach, for each of them."""
    values, label = np.array(prints, np.uint64), np.full(len(prints), -1)
    for start in range(len(values)):
        waiting = [start] if label[start] < 0 else []
        while waiting:
            i = waiting.pop()
            label[i] = start
            near = np.flatnonzero((np.bitwise_count(values ^ values[i]) <= DISTANCE) & (label < 0))
            label[near] = start
            waiting += near.tolist()
    return label.tolist()


def test_simhash_components(spark):
    rng, texts = random.Random(2), []
    for s in range(60):
        words = prose(s, rng.choice((3, 60, 300))).split()
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Edited"
    found = {r["doc_id"]: (r["print"], r["component_id"]) for r in simhash_components(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i][0] % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i][1] for i in range(len(texts))] == plain_components(prints)


def test_simhash_of_odd_documents(spark):
    rows = simhash_components(odd_documents(spark)).collect()
    assert len(rows) == 9
    # Texts without words share fingerprint 0, and the smallest id among them names the component.
    assert {r["component_id"] for r in rows if r["print"] == 0} == {1}
    assert simhash_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_close_pair_shares_a_way_round_the_ring():
    assert len(ring(0)) == 35
    rng = random.Random(1)
    for fixed in (0, *list(ring(0))[:3]):
        for _ in range(300):
            different = sum(1 << b for b in rng.sample([b for b in range(64) if not fixed >> b & 1], rng.randint(0, DISTANCE)))
            assert any(not different & way and all((different & step).bit_count() <= DISTANCE * k // 7 for k, step in enumerate(chain, 1))
                       for way, chain in ring(fixed).items())


def test_full_buckets_are_dealt_again_without_losing_links(spark, monkeypatch):
    rng, centre, prints = random.Random(5), random.Random(6).getrandbits(64), set()
    while len(prints) < 600:
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))))
    prints |= {rng.getrandbits(64) for _ in range(100)}
    prints = sorted(prints)
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    monkeypatch.setattr("factloom.llm.simhash.BUCKET_MEMBERS", 20)
    place, label = {p: i for i, p in enumerate(prints)}, list(range(len(prints)))
    links = [(place[r["a"] % (1 << 64)], place[r["b"] % (1 << 64)]) for r in linked_prints(table).collect()]
    for _ in prints:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    assert label == plain_components(prints)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_manifest_of_large_and_small_groups(spark):
    """One group of several subtrees, the last of which has a single leaf, and small ones; every proof leads to the root."""
    sizes = {None: 1, "a": 3, "b": 2 * 4096 + 1, "é": 64}
    rows = [(i, f"text {i}", g, "s", i, "kept", i) for g, n in sizes.items() for i in range(n)]
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(7)).withColumn("folded", folded("leaf", "proof")).collect()
    leaves = {g: [sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, "s", g, i, f"text {i}"))) for i in range(n)] for g, n in sizes.items()}
    subroots = [plain_root(leaves[g]) for g in sizes]
    assert len(found) == len(rows)
    assert sorted((r["leaf"], r["subroot"]) for r in found) == sorted((x, s) for g, s in zip(sizes, subroots) for x in leaves[g])
    assert {r["root"] for r in found} == {plain_root(subroots)} == {r["folded"] for r in found}


def test_changed_rows_fail_and_odd_rows_pass(spark):
    odd = odd_documents(spark)
    proven = manifest(odd, carried=[leaf_digest([F.lit("changed"), F.col("text")]).alias("other")])
    rows = proven.select(folded("leaf", "proof").alias("kept"), folded("other", "proof").alias("changed"), "root").collect()
    assert len(rows) == 9 and all(r["kept"] == r["root"] != r["changed"] for r in rows)
    assert manifest(odd.limit(0)).count() == 0


def test_addresses_fill_a_tree():
    for levels in range(1, 9):
        found = np.concatenate([veb_address(levels, k, np.arange(1 << k)) for k in range(levels)])
        assert sorted(found) == list(range((1 << levels) - 1))
    # Of four levels, the upper two come first, then each tree of two levels below them.
    assert veb_address(4, 3, np.arange(8)).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


def plain_divergence(rows):
    words, docs, found = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        words[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, seen in docs.items():
        kept = [w for w in seen if seen[w] >= 10]
        sources = [s for g, s in words if g == lang]

        def rates(count, kept=kept):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        def cost(p, q):
            return (p - q) ** 2 // (p + q)
        rate = {s: rates(words[lang, s]) for s in sources}
        whole = rates(sum((words[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(cost(rate[s][w], rate[o][w]) for w in kept), o.encode(), "pair") for o in sources if o != s]
            terms = [(-cost(rate[s][w], whole[w]), w.encode(), "term") for w in kept if words[lang, s][w] and rate[s][w] > whole[w]]
            found += [(lang, s, part, item.decode(), -v, k) for some in (pairs, sorted(terms)[:10]) for k, (v, item, part) in enumerate(sorted(some), 1)]
    return sorted(found)


def test_source_divergence(spark):
    rng = random.Random(8)
    vocabulary = [*prose(1, 60).split(), "Été", "naïve", "x1y", "B"]
    rows = [(" ".join(rng.choices(vocabulary[s * 5:], k=rng.randint(0, 80))), rng.choice(("en", "fr", None)), rng.choice((None, f"s{s}"))) for s in range(8) for _ in range(25)]
    rows += [("few words", "de", "a"), (None, "de", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence(docs).collect())) == plain_divergence(rows)
    odd = odd_documents(spark)
    assert sorted(map(tuple, source_divergence(odd).collect())) == plain_divergence([(r["text"], r["lang"], r["source"]) for r in odd.collect()])
    assert source_divergence(odd.limit(0)).count() == 0


def test_manifest_tries_changed_documents(spark, tmp_path):
    """Documents made up for the test: those whose id has a CRC-32 divisible by 7 are tried with another length."""
    from factloom.llm.merkle import document_manifest
    documents(spark, [prose(s, 9) for s in range(60)]).write.parquet(f"{tmp_path}/documents.parquet")
    verified = {r["doc_id"]: r["verified"] for r in document_manifest(spark, str(tmp_path)).collect()}
    assert verified == {i: zlib.crc32(str(i).encode()) % 7 != 0 for i in range(60)}
