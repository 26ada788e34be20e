"""Line deduplication by an exact set-similarity join.

A line is the set of its words. A line goes if an earlier one (by document, then by
place) has a Jaccard similarity of at least the threshold. Lines with equal sets are
first reduced to their earliest one. Of each remaining set only a prefix is compared:
with words ordered from rare to frequent, two similar sets share a word in their first
few. Pairs whose sizes, places of that word or parities rule out enough overlap are
dropped at once; the rest are verified on the whole sets.

Where very many sets share a word of their prefixes, each is first compared with the
earliest of them. A set that resembles it is settled: it goes, whatever else it
resembles, so it is compared only with sets that aren't. Large groups of near-copies
thus cost a comparison for each member, not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.words import free_names, hashed_words, mixed
from basketlab.session import arrow_batches, materialize, scratch_path, shuffles_freed

THRESHOLD = 0.8
BATCH = 1_000  # texts in a task's memory
BUCKET_BITS = 22
CROWD = 256  # sets with a prefix word in common from which they are first compared with the earliest
TURNS = 4  # parts of the words whose prefixes are joined one after the other, so that disks hold one part at a time
SENT = 1_000_000  # most set keys, of 8 bytes each, sent to every task


def _least(size: Column, threshold: float) -> Column:
    """Smallest whole number that is at least ``threshold * size``."""
    return F.ceil(size * threshold - 1e-9)


def _sets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Sets of words of all lines with words: text, line in it, size of the set, all sets' words."""
    for block in hashed_words(texts):
        if not len(block.hashes):
            continue
        ends = np.flatnonzero(block.points == 10)
        line = np.searchsorted(ends, block.begins)
        order = np.lexsort((block.hashes, line))
        line, words = line[order], block.hashes[order]
        new = np.append(True, (line[1:] != line[:-1]) | (words[1:] != words[:-1]))
        line, words = line[new], words[new]
        first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
        own = line[first]
        begins = np.searchsorted(ends, block.starts[:-1])
        text = np.searchsorted(begins, own, side="right") - 1
        yield block.first + text, own - begins[text], np.diff(np.append(first, len(words))), words


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """In how many lines words occur, by a hash of the word: a table of fixed size.

    It only orders words. So a task leaves out what it saw once, which frequent words never are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int32)
        for batch in batches:
            for _, _, _, words in _sets(batch["text"].to_pylist()):
                bucket, n = np.unique(_bucket(words), return_counts=True)
                total[bucket] += n.astype(np.int32)
        often = np.flatnonzero(total > 1)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(total[often].astype(np.int64))], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << BUCKET_BITS, np.int64)
    table[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return np.minimum(table, np.iinfo(np.int32).max).astype(np.int32)


def _keys(sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    return mixed(np.add.reduceat(mixed(words), np.cumsum(sizes) - sizes)).view(np.int64)


def _parities(sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each set dealt to 64 bits that say whether an odd number of its words fell there.

    Two sets differ in at least as many words as their parities differ in bits.
    """
    bits = np.uint64(1) << (words & np.uint64(63))
    return np.bitwise_xor.reduceat(bits, np.cumsum(sizes) - sizes).view(np.int64)


def _lines(docs: DataFrame, threshold: float) -> DataFrame:
    """A row for each line with words: its place ``at``, its set's hash, parities, size and prefix.

    The prefix holds so many of the set's rarest words that similar sets share one. Its
    last ``crowded`` words may be in as many prefixes as make a crowd.
    """
    spark = docs.sparkSession
    often = spark.sparkContext.broadcast(_frequencies(docs))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, line, sizes, words in _sets(list(batch["text"])):
                owner = np.repeat(np.arange(len(sizes)), sizes)
                lines = often.value[_bucket(words)]
                order = np.lexsort((words, lines, owner))
                keep = sizes - np.ceil(sizes * threshold - 1e-9).astype(np.int64) + 1
                place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                order = order[place < np.repeat(keep, sizes)]
                kept = (words[order] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                crowded = np.add.reduceat((lines[order] >= CROWD).astype(np.int32), np.cumsum(keep) - keep)
                yield pd.DataFrame({"id": batch["id"].to_numpy()[text], "digest": batch["digest"].to_numpy()[text],
                                    "line": line, "set": _keys(sizes, words),
                                    "parities": _parities(sizes, words), "size": sizes, "crowded": crowded,
                                    "prefix": np.split(kept, np.cumsum(keep)[:-1])})

    path = scratch_path(spark, "lines")
    (docs.mapInPandas(describe, f"id {docs.schema['id'].dataType.simpleString()}, digest long, line int, set long, "
                                "parities long, size int, crowded int, prefix array<int>").write.parquet(path))
    return spark.read.parquet(path).withColumn("at", F.struct("id", "digest", "line"))


def _words_of(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The words of the sets with these keys."""
    def all_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sizes, words in _sets(batch["text"].to_pylist()):
                keys = _keys(sizes, words)
                wanted = np.ones(len(keys), bool)
                if shared is not None:
                    found = np.minimum(np.searchsorted(shared.value, keys), len(shared.value) - 1)
                    wanted = shared.value[found] == keys
                offsets = np.concatenate([[0], np.cumsum(sizes[wanted])])
                own = words[np.repeat(wanted, sizes)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[wanted]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(own))],
                    ["set", "words"])

    shared, count = None, sets.count()
    if 0 < count <= SENT:
        shared = docs.sparkSession.sparkContext.broadcast(np.sort(sets.toArrow()["set"].to_numpy()))
    found = docs.select("text").mapInArrow(all_of, "set long, words array<long>").join(sets, "set", "left_semi")
    return materialize(found.groupBy("set").agg(F.first("words").alias("words")))


def _verified(docs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs of sets (``one``, ``other``) whose similarity reaches the threshold."""
    sets = _words_of(docs, materialize(pairs.select(F.explode(F.array("one", "other")).alias("set")).distinct()))
    both = (pairs.join(sets.select(F.col("set").alias("one"), F.col("words").alias("a")), "one")
            .join(sets.select(F.col("set").alias("other"), F.col("words").alias("b")), "other"))
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common >= _least(F.size("a") + F.size("b") - common, threshold)).select("one", "other")


def _may_match(x: Column, y: Column, parities: Column, threshold: float) -> tuple[Column, Column]:
    """Whether sets of sizes ``x`` and ``y`` can be similar by sizes and parities, and the overlap that takes."""
    overlap = _least((x + y) / (1 + threshold), threshold)
    return ((x >= _least(y, threshold)) & (y >= _least(x, threshold))
            & (F.bit_count(parities) <= x + y - 2 * overlap)), overlap


def _settled(docs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """Sets (``one``) of crowds that resemble the crowd's earliest set (``other``)."""
    sets = (lines.where(F.col("crowded") > 0).groupBy("set", "parities", "size")
            .agg(F.min("at").alias("first"), F.first(F.expr("slice(prefix, -crowded, crowded)")).alias("words")))
    members = sets.select("set", "parities", "size", "first", F.explode("words").alias("word"))
    crowds = (members.groupBy("word").agg(F.min(F.struct("first", "set", "parities", "size")).alias("head"),
                                          F.count(F.lit(1)).alias("n")).where(F.col("n") >= CROWD))
    close, _ = _may_match(F.col("size"), F.col("head.size"), F.col("parities").bitwiseXOR(F.col("head.parities")), threshold)
    pairs = materialize(members.join(crowds, "word").where((F.col("first") > F.col("head.first")) & close)
                        .select(F.col("set").alias("one"), F.col("head.set").alias("other")).distinct())
    return pairs if pairs.isEmpty() else materialize(_verified(docs, pairs, threshold))


def _similar(docs: DataFrame, lines: DataFrame, settled: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different sets (``one``, ``other``), not both settled, whose similarity reaches the threshold."""
    sets = lines.dropDuplicates(["set"]).withColumn("open", F.lit(True))
    if not settled.isEmpty():
        done = settled.select(F.col("one").alias("set"), F.lit(False).alias("left")).distinct()
        sets = sets.join(done, "set", "left").withColumn("open", F.col("left").isNull())
    sets = materialize(sets.select("set", "parities", "size", "open", "prefix"))
    # The size and the word's place share one number, which keeps the rows of the join short.
    prefixes = (sets.select("set", "parities", "size", "open", F.posexplode("prefix").alias("place", "word"))
                .select("word", "set", "parities", "open", (F.col("size") * F.lit(1 << 32) + F.col("place")).alias("fit")))

    def size(side: str) -> Column:
        return F.shiftright(F.col(f"{side}.fit"), 32)

    def left(side: str) -> Column:
        return size(side) - F.col(f"{side}.fit").bitwiseAND(F.lit((1 << 32) - 1))

    close, overlap = _may_match(size("x"), size("y"), F.col("x.parities").bitwiseXOR(F.col("y.parities")), threshold)
    once = (F.col("x.set") < F.col("y.set")) | ~F.col("y.open")

    def sharing(turn: int) -> DataFrame:
        own = prefixes.where(F.pmod("word", F.lit(TURNS)) == turn)
        return materialize(own.where("open").alias("x").join(own.alias("y"), F.col("x.word") == F.col("y.word"))
                           .where(once & close & (F.least(left("x"), left("y")) >= overlap))
                           .select(F.col("x.set").alias("one"), F.col("y.set").alias("other")).distinct())

    pairs = materialize(reduce(DataFrame.unionByName, map(sharing, range(TURNS))).distinct())
    return _verified(docs, pairs, threshold)


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Lines of ``docs`` (``id``, ``digest``, ``text``) that an earlier line resembles: their ``at``."""
    lines = _lines(docs, threshold)
    firsts = lines.groupBy("set", "parities").agg(F.min("at").alias("first"))
    settled = _settled(docs, lines, threshold)
    pairs = materialize(_similar(docs, lines, settled, threshold)).unionByName(settled)
    links = pairs.unionByName(pairs.select(F.col("one").alias("other"), F.col("other").alias("one")))
    before = (links.join(firsts.select(F.col("set").alias("other"), "first"), "other")
              .groupBy(F.col("one").alias("set")).agg(F.min("first").alias("before")))
    known = firsts.join(before, "set", "left").select("set", "parities", F.least("first", "before").alias("earliest"))
    return lines.select("set", "parities", "at").join(known, ["set", "parities"]).where(F.col("at") > F.col("earliest")).select("at")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                threshold: float = THRESHOLD) -> DataFrame:
    """Remove repeated lines from every text; adds ``n_lines`` and ``n_removed``.

    Documents are ordered by ``id_col``, nulls first, those of equal ids by a hash of
    their text. Rows equal in both count as one document and are treated alike. Lines
    without a word stay. Null texts stay null and have no lines. Other columns are kept,
    but for any named ``n_lines`` or ``n_removed``, which are replaced.
    """
    digest = F.xxhash64(text_col)
    own = docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.col(text_col).alias("text"))
    own_id, own_digest, lost = free_names(docs.columns, "_id", "_digest", "_gone")
    with arrow_batches(docs.sparkSession, BATCH), shuffles_freed(docs.sparkSession):
        repeated = repeated_lines(own.where(F.col("text").isNotNull()), threshold)
    gone = (repeated.groupBy(F.col("at.id").alias(own_id), F.col("at.digest").alias(own_digest))
            .agg(F.collect_set("at.line").alias(lost)))
    found = docs.join(gone, docs[id_col].eqNullSafe(gone[own_id]) & (digest == gone[own_digest]), "left")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains(lost, i))
    return (found.withColumns({
        "n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)),
        "n_removed": F.when(F.col(lost).isNull(), 0).otherwise(F.size(lost)),
        text_col: F.when(F.col(lost).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))})
        .drop(own_id, own_digest, lost))
