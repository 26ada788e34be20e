"""Byte-level BPE: texts to token ids and back.

Texts beyond a chunk's length are dealt out as overlapping chunks, which are split
into pre-tokens in parallel and cut where the pre-tokens of neighbours meet; the
pieces between the cuts are then encoded. Decoding joins the raw bytes of the tokens.
Ids are stored as little-endian unsigned 32-bit integers, the form in which training
jobs read them.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.chunks import CHUNK, OVERLAP, pieces_of_long_texts, repeat_copies, text_groups

# The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _tokens(path: str) -> list[bytes]:
    ranks = _ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _starts(text: str) -> list[int]:
    import regex

    return [0, *accumulate(map(len, regex.findall(PATTERN, text)))][:-1]


def encode(text: Column, ranks: str) -> Column:
    """Token ids of a text column as one binary value; ``ranks`` is the path of a ``.tiktoken`` file."""
    @F.pandas_udf("binary")
    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            encoding = _encoding(ranks)
            yield pd.Series([encoding.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes()
                             for t in texts], dtype=object)

    return run(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that token ids stand for."""
    @F.pandas_udf("binary")
    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in series:
            token = _tokens(ranks).__getitem__
            yield pd.Series([b"".join(map(token, np.frombuffer(v, "<u4").tolist())) for v in values], dtype=object)

    return run(ids)


def summary(text: Column, ranks: str) -> Column:
    """``n_tokens`` of a text, ``ids_sha256`` and the ``decoded_sha256`` of what the ids stand for, in one step."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            encoding, token, rows = _encoding(ranks), _tokens(ranks).__getitem__, []
            for text in texts:
                ids = encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4")
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(b"".join(map(token, ids.tolist()))).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return run(text)


def _joined(column: str) -> Column:
    """Binary values of a group's pieces, joined in order."""
    parts = F.array_sort(F.collect_list(F.struct("run", F.hex(column).alias("hex"))))
    return F.unhex(F.array_join(F.transform(parts, lambda x: x["hex"]), ""))


def encode_documents(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                     chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode every text: ``id_col``, ``n_tokens`` and ``ids`` (see ``encode``).

    A null text counts as empty and gets no ids. One row is returned for each row,
    repeated ones included; other columns are left out.
    """
    texts = text_groups(docs, id_col, text_col)
    short = texts.where(F.length("text") <= chunk).select("id", encode(F.col("text"), ranks).alias("ids"))
    return (short.unionByName(_encode_long(texts, ranks, chunk, overlap))
            .select(F.col("id").alias(id_col), _count("ids"), "ids"))


def _count(ids: str) -> Column:
    return (F.octet_length(ids) / 4).cast("long").alias("n_tokens")


def _encode_long(texts: DataFrame, ranks: str, chunk: int, overlap: int) -> DataFrame:
    """``id`` and ``ids`` of the texts beyond a chunk's length."""
    pieces = pieces_of_long_texts(texts.where(F.length("text") > chunk), _starts, chunk, overlap)
    long = (pieces.select("id", "digest", "copies", "run", encode(F.col("piece"), ranks).alias("ids"))
            .groupBy("id", "digest", "copies").agg(_joined("ids").alias("ids")))
    return repeat_copies(long).select("id", "ids")


def round_trips(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Encode every text and decode it again: ``id_col`` and the columns of ``summary``.

    Rows are treated as by ``encode_documents``. Where ids and bytes themselves aren't
    needed, this keeps them inside the tasks.
    """
    texts = text_groups(docs, id_col, text_col)
    short = texts.where(F.length("text") <= chunk).select("id", summary(F.col("text"), ranks).alias("found")).select("id", "found.*")
    long = _encode_long(texts, ranks, chunk, overlap).select(
        "id", _count("ids"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))
    return short.unionByName(long).withColumnRenamed("id", id_col)
