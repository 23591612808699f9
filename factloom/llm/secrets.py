"""Finding secrets in texts: known forms, and strings that look random.

Assignments to names such as ``password``, access keys and long hexadecimal numbers are found by
pattern. Two character-level Markov models, one of random strings and one of ordinary identifiers,
then judge the remaining long runs by the ratio of their likelihoods.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.graphs import saved

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# Name, value of 12 or more characters; the name in either case.
ASSIGN = r"""(?:(?i)(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
# Whole runs of 16 or more characters, and ordinary words to compare them with.
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
WORD = r"[A-Za-z_-]{8,}"


def match_spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern as structs of start, end (code points, end exclusive) and value.

    Positions are summed up within runs of matches first, then over the runs, as an array is copied
    whenever it grows: a text with very many matches has about as many runs as matches in each.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], found)).alias("spans"))

    def runs(pieces: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        run = lambda start: F.aggregate(F.slice(pieces, start, size), F.struct(F.lit(0).alias("at"), none.alias("spans")), step)
        return F.transform(F.sequence(F.lit(1), F.size(pieces), size), run)

    def join(state: Column, run: Column) -> Column:
        moved = F.transform(run["spans"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value")))
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["runs"], F.array(moved)).alias("runs"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<array<struct<start:int,end:int,value:string>>>)").alias("runs"))
    # The array of one element gives the pieces a name, so that they are cut out once and not for each run.
    walked = F.transform(F.array(pieces), lambda p: F.aggregate(runs(p), start, join, lambda s: F.flatten(s["runs"])))[0]
    return F.when(text.rlike(pattern), walked).otherwise(none)


def overlapped(spans: Column, start: Column, end: Column) -> Column:
    """Whether one of some ordered spans, none of which overlap each other, overlaps this one; found by bisection."""
    halves = F.sequence(F.floor(F.log2(F.size(spans) + 1)).cast("int"), F.lit(0))
    ahead = lambda at, half: at + F.when(F.get(spans, at + F.pow(F.lit(2), half).cast("int") - 1)["start"] < end, F.pow(F.lit(2), half).cast("int")).otherwise(0)
    before = F.aggregate(halves, F.lit(0), ahead)
    return F.coalesce(F.get(spans, before - 1)["end"] > start, F.lit(False))


def likelihood_ratios(samples: DataFrame) -> Column:
    """Fit both models and return, for each two characters of the alphabet, the log of their ratio.

    ``samples`` has value and secret (boolean). Pairs of characters are counted over all samples;
    the driver gets at most one count for each pair and label. Every pair counts once more, so
    unseen pairs say little, and without samples of either kind no string looks random.
    """
    pairs = (samples.where("length(value) > 1").withColumn("at", F.explode(F.expr("sequence(1, length(value) - 1)")))
             .select("secret", F.expr(f"instr('{ALPHABET}', substring(value, at, 1)) - 1").alias("a"), F.expr(f"instr('{ALPHABET}', substring(value, at + 1, 1)) - 1").alias("b"))
             .where("a >= 0 and b >= 0").groupBy("secret", "a", "b").count().collect())
    n = len(ALPHABET)
    counts = {label: [[1.0] * n for _ in range(n)] for label in (True, False)}
    for row in pairs:
        counts[row["secret"]][row["a"]][row["b"]] += row["count"]
    both = {row["secret"] for row in pairs} == {True, False}
    chance = {label: [[x / sum(line) for x in line] for line in table] for label, table in counts.items()}
    ratios = [math.log(chance[True][a][b] / chance[False][a][b]) if both else -1.0 for a in range(n) for b in range(n)]
    return F.split(F.lit(",".join(f"{x:.5g}" for x in ratios)), ",").cast("array<double>")


def randomness(value: Column, ratios: Column) -> Column:
    """How much likelier a string is under the model of random strings, as a logarithm."""
    code = lambda at: F.instr(F.lit(ALPHABET), value.substr(at, F.lit(1))) - 1
    score = lambda total, at: total + F.element_at(ratios, code(at) * len(ALPHABET) + code(at + 1) + 1)
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), score)


def joined_spans(spans: Column) -> Column:
    """Spans as text, kind:start:end, comma-joined in the array's order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, *, samples: DataFrame | None = None, min_ratio: float = 10.0, sample_docs: int = 2_000) -> DataFrame:
    """The secrets of each text: doc_id, base, added; arrays of structs start, rank, kind, end, value.

    base holds the known forms, each kind found by itself from left to right; added holds runs that
    look random and don't overlap those. Both are sorted by start, then kind. A NULL text is empty.
    ``samples`` (value, secret) trains the models; by default the values of known secrets do,
    in upper case too, against ordinary words of about ``sample_docs`` documents. ``min_ratio`` is the least logarithm
    of the ratio of likelihoods.
    """
    text = F.coalesce("text", F.lit(""))
    tagged = lambda spans, rank: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(KINDS[rank]).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    named = F.filter(match_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 12)
    every = max(1, docs.count() // sample_docs)
    chosen = F.pmod(F.xxhash64(text), F.lit(every)) == 0
    known = {"assign": tagged(named, 0), "access": tagged(match_spans(text, ACCESS), 1), "hex": tagged(match_spans(text, HEX), 2)}
    found = saved(docs.select("doc_id", *[spans.alias(kind) for kind, spans in known.items()], tagged(match_spans(text, RUN), 3).alias("runs"),
                              F.when(chosen, F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("words")), "secrets")
    found = found.withColumn("base", F.array_sort(F.concat(*known)))
    if samples is None:
        secret = F.when(F.col("s.rank") == 0, F.regexp_extract("s.value", ASSIGN, 2)).otherwise(F.col("s.value"))
        samples = (found.select(F.explode("base").alias("s")).select(F.explode(F.array(secret, F.upper(secret))).alias("value"), F.lit(True).alias("secret"))
                   .union(found.select(F.explode("words"), F.lit(False))))
    ratios = likelihood_ratios(samples)
    apart = lambda s: ~(overlapped(F.col("assign"), s["start"], s["end"]) | overlapped(F.col("access"), s["start"], s["end"]) | overlapped(F.col("hex"), s["start"], s["end"]))
    return found.select("doc_id", "base", F.filter("runs", lambda s: apart(s) & (randomness(s["value"], ratios) >= min_ratio)).alias("added"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the known forms, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
                        joined_spans(F.array_sort(F.concat("base", "added"))).alias("spans"))
