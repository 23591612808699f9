"""Packing documents into token sequences of fixed length by concatenating and cutting.

A first pass turns texts into token ids and counts each partition's tokens. Sums over the
partitions' totals then give every document its place in one long row of tokens, which is cut
every 1024 tokens: each piece of a document follows from its place alone. Only the last sequence
has room left.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.graphs import bound_batches, saved
from factloom.llm.text_arrays import slices

# How the vocabulary's byte-pair encoding splits a text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def load_encoding(ranks: str, end_of_text: str = "<|endoftext|>") -> tiktoken.Encoding:
    """A byte-pair encoding from a file of ranks; the end-of-text mark gets the id after them."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={end_of_text: len(merges)})


def _tokenise(ranks: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, task, before = load_encoding(ranks), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                ids = [np.append(encoding.encode_to_numpy(t or "", allowed_special="all"), 0).astype(np.uint32) for t in texts[part]]
                tokens = np.array([len(x) for x in ids])
                # Most ids fit two bytes.
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part], "task": task, "before": before + np.cumsum(tokens) - tokens, "tokens": tokens,
                                    "ids": [(x.astype(np.uint16) if encoding.max_token_value < 1 << 16 else x).tobytes() for x in ids]})
                before += int(tokens.sum())
    return read


def _cut(places: dict[int, int], length: int, with_ids: bool):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            tokens = batch["tokens"].to_numpy()
            width = len(batch["ids"].iloc[0]) // tokens[0]
            ids = np.frombuffer(b"".join(batch["ids"]), np.uint16 if width == 2 else np.uint32).astype("<u4")
            begin = batch["task"].map(places).to_numpy() + batch["before"].to_numpy()
            pieces = (begin + tokens - 1) // length - begin // length + 1
            doc = np.repeat(np.arange(len(batch)), pieces)
            sequence = begin[doc] // length + np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            low = np.maximum(begin[doc], sequence * length)
            high = np.minimum((begin + tokens)[doc], (sequence + 1) * length)
            at = low - begin[doc] + (np.cumsum(tokens) - tokens)[doc]
            cut = [ids[a:b] for a, b in zip(at, at + high - low, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[doc], "start": low - begin[doc], "length": high - low,
                                "ids_crc32": [zlib.crc32(x) for x in cut], "doc_tokens": tokens[doc], "sequence_id": sequence, "offset": low - sequence * length,
                                "ids": [x.astype(np.int32) for x in cut] if with_ids else None})
    return read


def pack_documents(docs: DataFrame, *, length: int = 1024, ranks: str | None = None, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids.

    A document's ids are those of its whole text (a NULL text is empty) and a closing 0. start
    counts those before the piece, offset the ids before it in its sequence. ids_crc32 is taken
    over the ids as little-endian 32-bit numbers; ids is NULL unless ``with_ids``. Every sequence
    but the last has ``length`` ids. ``ranks`` is the vocabulary, by default byte_bpe_50k.tiktoken
    in the folder that TOKENIZER_DIR names; every executor reads it. Documents keep the order in
    which the table is read; the driver gets one total for each partition.
    """
    bound_batches(docs.sparkSession)
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = saved(docs.select("doc_id", "text").mapInPandas(_tokenise(ranks), "doc_id long, task int, before long, tokens long, ids binary"), "tokens")
    totals = encoded.groupBy("task").agg(F.max(F.col("before") + F.col("tokens")).alias("tokens")).orderBy("task").toPandas()
    places = dict(zip(totals["task"].tolist(), (totals["tokens"].cumsum() - totals["tokens"]).tolist(), strict=True))
    return encoded.mapInPandas(_cut(places, length, with_ids), _PIECES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_ids=False).drop("ids")


def pack_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of token sequences, ids included."""
    return pack_documents(docs)
