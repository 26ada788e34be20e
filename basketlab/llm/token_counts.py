"""Token counts of whole texts, equal to those of the ``tokenizers`` library.

Texts beyond a chunk's length are encoded as overlapping chunks: the overlaps are
encoded from both sides with offsets, the chunks are spliced at the first boundary
that both sides share and that no context can move, and chunks without such a
boundary are joined.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.byte_bpe import PATTERN
from basketlab.llm.chunks import CHUNK, OVERLAP, pieces_of_long_texts, repeat_copies, text_groups


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The file's vocabulary in ``tiktoken``, which gives the same tokens several times faster."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    # The file writes each byte as a visible character: itself, or the next free one from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _starts(path: str, text: str) -> list[int]:
    """Where words begin, by the offsets of the tokens; a blank before a word belongs to it."""
    found = _tokenizer(path).encode(text, add_special_tokens=False)
    starts, last = [], object()
    for word, (start, _) in zip(found.word_ids, found.offsets):
        if word is None or word != last:
            starts.append(start - 1 if start and text[start] != " " and text[start - 1] == " " else start)
        last = word
    return starts


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Tokens of every text: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a byte-level ``.json`` file that every machine can
    read. A null text counts as empty and has no tokens. One row is returned for each
    row, repeated ones included; other columns are left out.
    """
    texts = text_groups(docs, id_col, text_col)

    @F.pandas_udf("long")
    def count(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in series:
            encoding = _encoding(tokenizer)
            yield pd.Series([len(encoding.encode_to_numpy(t, allowed_special="all")) for t in values], dtype="int64")

    size = F.length("text")
    short = texts.where(size <= chunk).select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                                              count("text").alias("n_tokens"))
    pieces = pieces_of_long_texts(texts.where(size > chunk), lambda t: _starts(tokenizer, t), chunk, overlap)
    long = (pieces.select("id", "digest", "copies", F.octet_length("piece").alias("n_bytes"),
                          count("piece").alias("n_tokens"))
            .groupBy("id", "digest", "copies")
            .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens")))
    return (short.unionByName(repeat_copies(long).select("id", "n_bytes", "n_tokens"))
            .withColumnRenamed("id", id_col))
