"""Cutting very long texts into pieces that a tokenizer can encode one by one.

A tokenizer first splits a text into pre-tokens. Cutting a text anywhere else than
between two pre-tokens changes the tokens around the cut. So a long text is dealt
out as chunks that overlap, each chunk's pre-tokens in the overlaps are found in
parallel, and the text is cut where both neighbours agree. Where an overlap holds no
such place, its two chunks are joined and encoded as one longer piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 65_536  # characters
OVERLAP = 2_048

# One blank between two characters that aren't white space: it always starts a new
# pre-token, whatever stands before or after.
STABLE = re.compile(r"(?<=\S) (?=\S)")


def text_groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id``, ``text`` (null becomes empty) of any table of documents."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def pieces_of_long_texts(docs: DataFrame, starts: Callable[[str], list[int]],
                         chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Cut the texts of ``docs`` (columns ``id``, ``text``) where pre-tokens meet.

    ``starts`` gives the offsets of pre-tokens in a text. Returns ``id``, ``digest``
    (of the text), ``copies`` (rows that were equal), ``run`` (the piece's place) and
    ``piece``. The pieces of a text, in order, are the text.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for part, at in enumerate(range(0, len(row.text), chunk)):
                    yield pd.DataFrame([(row.id, row.digest, row.copies, part, at,
                                         row.text[at:at + chunk + overlap])],
                                       columns=["id", "digest", "copies", "part", "at", "piece"])

    @F.pandas_udf("head array<long>, tail array<long>")
    def shared(at: pd.Series, piece: pd.Series) -> pd.DataFrame:
        def stable(start: int, text: str, least: int) -> list[int]:
            # The first pre-token of a text cut anywhere may be the rest of one.
            found = set(starts(text)[1:])
            return [start + m.start() for m in STABLE.finditer(text) if least <= m.start() in found]

        before = min(chunk, overlap)  # what the earlier chunk knows of the text before the overlap
        return pd.DataFrame({
            "head": [stable(a, p[:overlap], 0) for a, p in zip(at, piece)],
            "tail": [stable(a + chunk - before, p[chunk - before:], before) for a, p in zip(at, piece)]})

    id_type = docs.schema["id"].dataType.simpleString()
    parts = (docs.groupBy("id", "text").agg(F.count(F.lit(1)).alias("copies"))
             .select("id", F.sha2("text", 256).alias("digest"), "copies", "text")
             .mapInPandas(cut, f"id {id_type}, digest string, copies long, part long, at long, piece string")
             .repartition("id", "digest", "part"))
    order = Window.partitionBy("id", "digest").orderBy("part")
    agreed = F.array_min(F.array_intersect("marks.tail", F.lead("marks.head").over(order)))
    marked = (parts.withColumn("marks", shared("at", "piece"))
              .withColumn("end", agreed)
              .withColumn("begin", F.coalesce(F.lag("end").over(order), F.col("at")))
              # Pieces go on in one run until neighbours agree on an end.
              .withColumn("run", F.count("end").over(order.rowsBetween(Window.unboundedPreceding, -1))))
    end = F.coalesce("end", F.col("at") + chunk)
    own = F.substring("piece", (F.col("begin") - F.col("at") + 1).cast("int"), (end - F.col("begin")).cast("int"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("part", own.alias("own")))), lambda x: x["own"])
    return (marked.groupBy("id", "digest", "copies", "run")
            .agg(F.array_join(texts, "").alias("piece"))
            .repartition("id", "digest", "run"))


def repeat_copies(rows: DataFrame) -> DataFrame:
    """One row for each of the ``copies`` that a row stands for."""
    return rows.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")
