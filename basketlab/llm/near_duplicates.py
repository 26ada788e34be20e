"""Near-duplicate documents by consistent weighted sampling.

A text is the multiset of its runs of five words, each weighted by how often it occurs
in the text and by the logarithm of how few documents hold it. Improved consistent
weighted sampling draws samples from it such that two texts share a sample with a
probability equal to their weighted Jaccard similarity. Samples are joined into bands;
texts that agree in a band are candidates and are verified on their whole weights.
Groups are the connected components of verified pairs.

Equal texts are one node. In a band that many texts share, each is first compared with
the most typical one only, which shares bands with the most texts, and in crowded bands
then with some others of that one's group. What this leaves unconnected is compared with
all others in the band, save for those that can't be similar: one minus the similarity is
a distance, so the triangle inequality rules some out, and parities of the runs of words
tell in how many of them two texts differ at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketlab.llm.words import STEP, free_names, hashed_words, mixed
from basketlab.session import arrow_batches, materialize, shuffles_freed, stored

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 12, 4
COMMON = 0.01  # share of documents from which a run of words counts as common
BUCKET_BITS = 18
SENT = 1_000_000  # most keys of fixed size sent to every task
BATCH = 1_000  # texts, or pairs of them, in a task's memory
CROWD, PIVOTS = 64, 8  # texts that make a band crowded, and how many of them others are compared with first
LEVELS = (1.0, 0.8, 0.65, 0.4)  # least weights of the shingles whose parities are kept together
PARITIES = 8  # numbers of 64 bits that hold the parities of a level
SENT_VALUES = 4_000_000  # most shingles, of 12 bytes each with their weights, sent to every task
APART = 14  # most of 48 sample bits in which candidates differ; at a similarity of 0.8 about 5 do


def _shingles(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of five words of whole texts, in blocks: first text, owner of each run, hashes.

    A text of fewer than five words has one run, one without words has none.
    """
    for block in hashed_words(texts):
        words = block.hashes
        if not len(words):
            continue
        edges = np.searchsorted(block.begins, block.starts)
        counts = np.diff(edges)
        owner = np.repeat(np.arange(block.count), counts)
        left = edges[1:][owner] - np.arange(len(words))  # words from here to the text's end
        runs = np.zeros(len(words), np.uint64)
        for k in range(min(WORDS, len(words))):
            some = len(words) - k
            runs[:some] = np.where(left[:some] > k, mixed(runs[:some] * STEP + words[k:]), runs[:some])
        keep = (left >= WORDS) | ((counts[owner] < WORDS) & (left == counts[owner]))
        yield block.first, owner[keep], runs[keep]


def _distinct(owner: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text, sorted, and how often each occurs."""
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (runs[1:] != runs[:-1])))
    return owner[new], runs[new], np.diff(np.append(new, len(runs)))


class Rarity:
    """Inverse document frequencies ``log(1 + 1 / share of documents)``, relative to that of the share ``COMMON``.

    Shingles of a smaller share get 1.
    """

    def __init__(self, shingles: np.ndarray, shares: np.ndarray):
        order = np.argsort(shingles)
        self.shingles, self.values = shingles[order], np.minimum(1, np.log1p(1 / shares[order]) / np.log1p(1 / COMMON))

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.values[at], 1.0)


def _common_shingles(docs: DataFrame) -> Rarity:
    """Count in how many documents the common shingles occur.

    The first pass counts buckets of shingles. Only shingles of buckets as full as a
    common shingle makes them are counted one by one, so none is missed.
    """
    count = docs.count()
    least = max(2.0, COMMON * count)
    down = np.uint64(64 - BUCKET_BITS)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, _, shingles in _shingles(batch["text"].to_pylist()):
                total += np.bincount((shingles >> down).astype(np.int64), minlength=len(total))
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["key", "n"])

    def counted(function) -> pa.Table:
        found = docs.select("text").mapInArrow(function, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        return found.where(F.col("n") >= least).toArrow()

    full = np.zeros(1 << BUCKET_BITS, bool)
    full[counted(buckets)["key"].to_numpy()] = True
    if not full.any():
        return Rarity(np.zeros(0, np.uint64), np.zeros(0))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, owner, shingles in _shingles(batch["text"].to_pylist()):
                own = full[(shingles >> down).astype(np.int64)]
                if not own.any():
                    continue
                keys, n = np.unique(_distinct(owner[own], shingles[own])[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    table = counted(single)
    return Rarity(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy() / count)


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, np.ndarray]:
    """Gamma(2, 1) variates, and logarithms of others, to be drawn by 16 bits of a hash."""
    rng = np.random.default_rng(11)
    return rng.gamma(2, 1, 1 << 16) + 1e-9, np.log(rng.gamma(2, 1, 1 << 16) + 1e-300)


def _parities(row: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Shingles of each text dealt to bits, by level, that say whether an odd number fell there."""
    level = sum((weights < least).astype(np.int64) for least in LEVELS)
    kept = np.flatnonzero(level < len(LEVELS))
    width = 64 * PARITIES
    place = (shingles[kept] >> np.uint64(32)).astype(np.int64) % width
    total = np.zeros((row[-1] + 1) * len(LEVELS) * width, np.uint8)  # overflows keep the parity
    np.add.at(total, (row[kept] * len(LEVELS) + level[kept]) * width + place, np.uint8(1))
    return np.packbits(total & 1).view(np.uint64).reshape(row[-1] + 1, -1)


def _samples(texts: list[str], rarity: Rarity) -> np.ndarray:
    """Improved consistent weighted sampling: for each text its bands, a bit of every sample, its weight's class.

    Then come the text's weight in thousandths and the parities of its shingles.
    """
    out = np.zeros((len(texts), BANDS + 3 + len(LEVELS) * PARITIES), np.uint64)
    gamma, log_gamma = _variates()
    low = np.uint64(0xFFFF)
    for first, owner, shingles in _shingles(texts):
        owner, shingles, counts = _distinct(owner, shingles)
        single = rarity(shingles)
        weights = counts * single
        heavy = np.flatnonzero(weights != 1)
        logs = np.log(weights[heavy])
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        rows = first + owner[starts]
        bits = np.zeros(len(rows), np.uint64)
        for band in range(BANDS):
            joined = np.full(len(rows), np.uint64(band + 1))
            for row in range(ROWS):
                draw = mixed(shingles + np.uint64((band * ROWS + row + 1) * int(STEP) % 2**64))
                r = gamma[(draw & low).astype(np.int64)]
                shift = (draw >> np.uint64(32)) / 2.0 ** 32
                # Steps by which weights are rounded down; a weight of one needs none.
                shift[heavy] -= np.floor(logs / r[heavy] + shift[heavy])
                value = log_gamma[(draw >> np.uint64(16) & low).astype(np.int64)] - r * (1 - shift)
                # The least value stands for the sampled shingle and its step.
                sample = np.minimum.reduceat(value, starts).view(np.uint64)
                joined = mixed(joined * STEP + sample)
                bits = bits << np.uint64(1) | mixed(sample) >> np.uint64(63)
            out[rows, band] = joined
        out[rows, BANDS] = bits
        whole = np.add.reduceat(weights, starts)
        out[rows, BANDS + 1] = 1 + np.floor(np.log(whole + 1) / -np.log(THRESHOLD))
        out[rows, BANDS + 2] = np.ceil(1000 * whole)
        odd = counts % 2 == 1
        row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(owner))))
        out[rows, BANDS + 3:] = _parities(row, shingles, np.where(odd, single, 0))
    return out


def _nodes(docs: DataFrame, rarity) -> DataFrame:
    """A row for each distinct text with words: ``node`` and its ``samples``."""
    @F.arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        samples = _samples(texts.to_pylist(), rarity.value).view(np.int64)
        some = samples[:, BANDS + 1] > 0
        offsets = np.concatenate([[0], np.cumsum(some * samples.shape[1])])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(samples[some].ravel()))

    return (docs.select("node", sketch("text").alias("samples")).where(F.size("samples") > 0)
            .groupBy("node").agg(F.first("samples").alias("samples")))


def _vectors(docs: DataFrame, nodes: DataFrame, rarity) -> DataFrame:
    """Weights of the texts of ``nodes``: sorted ``shingles`` and their ``weights``."""
    @F.pandas_udf("shingles array<long>, weights array<float>")
    def weigh(series: pd.Series) -> pd.DataFrame:
        shingles, weights = [np.zeros(0, np.int64)] * len(series), [np.zeros(0, np.float32)] * len(series)
        for first, owner, found in _shingles(list(series)):
            owner, found, counts = _distinct(owner, found)
            value = (counts * rarity.value(found)).astype(np.float32)
            cuts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            for row, s, w in zip(owner[cuts], np.split(found.view(np.int64), cuts[1:]), np.split(value, cuts[1:])):
                shingles[first + row], weights[first + row] = s, w
        return pd.DataFrame({"shingles": shingles, "weights": weights})

    if nodes.count() <= SENT:
        nodes = F.broadcast(nodes)
    own = docs.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    return materialize(own.select("node", weigh("text").alias("vector")))


@F.pandas_udf(DoubleType())
def _jaccard(one: pd.DataFrame, other: pd.DataFrame) -> pd.Series:
    """Weighted Jaccard similarity of two texts' weights."""
    def of(a, x, b, y) -> float:
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        common = np.minimum(x[i], y[j]).sum(dtype=np.float64)
        return common / (x.sum(dtype=np.float64) + y.sum(dtype=np.float64) - common)

    return pd.Series(map(of, one["shingles"], one["weights"], other["shingles"], other["weights"]), dtype="float64")


def _compared(docs: DataFrame, pairs: DataFrame, rarity) -> DataFrame:
    """The distinct pairs ``a``, ``b`` and the ``similarity`` of their texts."""
    pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    vectors = _vectors(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), rarity)
    # Sent whole, a text's weights aren't shuffled once for each of its pairs.
    if (vectors.agg(F.sum(F.size("vector.shingles"))).first()[0] or 0) <= SENT_VALUES:
        vectors = F.broadcast(vectors)
    both = (pairs.join(vectors.select(F.col("node").alias("a"), F.col("vector").alias("x")), "a")
            .join(vectors.select(F.col("node").alias("b"), F.col("vector").alias("y")), "b"))
    return materialize(both.select("a", "b", _jaccard("x", "y").alias("similarity")))


def _alike(one: str, other: str) -> Column:
    """Whether so many sample bits agree that two texts can be similar."""
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other))) <= APART


def _differ_little(one: str, other: str, threshold: float) -> Column:
    """Whether two texts' weights and parities (``sketch``) leave room for a similarity of ``threshold``.

    Each differing bit stands for a shingle that one text holds more often than the other.
    """
    costs = F.array(*[F.lit(int(1000 * least)) for least in LEVELS for _ in range(PARITIES)])
    differing = F.zip_with(f"{one}.parities", f"{other}.parities", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    least = F.aggregate(F.zip_with(differing, costs, lambda n, cost: n * cost), F.lit(0), lambda total, n: total + n)
    return least <= (F.col(f"{one}.weight") + F.col(f"{other}.weight")) * ((1 - threshold) / (1 + threshold) + 1e-5)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``, ``b``: ``node`` and its ``group``, the least node.

    Each round takes the least group among a node's neighbours and then that group's own
    group, so the number of rounds grows with the logarithm of a component's width.
    Each round is stored, as sizes estimated from one round to the next would explode.
    """
    edges = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("group")), "groups")
    while True:
        near = (edges.join(groups.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near")))
        step = groups.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("via"))
        jump = groups.select(F.col("node").alias("via"), F.col("group").alias("far"))
        step = stored(step.join(jump, "via").select("node", "old", F.least("via", "far").alias("group")), "groups")
        groups = step.select("node", "group")
        if step.where(F.col("old") != F.col("group")).isEmpty():
            return groups


def _placed(members: DataFrame, groups: DataFrame, compared: DataFrame) -> DataFrame:
    """Add to the ``members`` of bands their ``group``, the centre's group ``main`` and how ``far`` they are from it."""
    known = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    main = known.where(F.col("node") == F.col("centre")).select("key", F.col("group").alias("main"))
    far = compared.select(F.col("a").alias("node"), F.col("b").alias("centre"), (1 - F.col("similarity")).alias("far"))
    far = far.unionByName(far.select(F.col("centre").alias("node"), F.col("node").alias("centre"), "far"))
    return known.join(main, "key").join(far, ["node", "centre"], "left").select(
        "key", "node", "bits", "n", "centre", "group", "main", "far")


def _grouped(docs: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    """For each row its ``id``, the ``node`` of its text and the ``group`` of that node."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("node", F.md5("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(_common_shingles(texts))
    nodes = materialize(_nodes(texts, rarity))
    size = F.get("samples", BANDS + 1)
    # Similar texts have weights of the same class or of neighbouring ones.
    bands = (nodes.select("node", F.get("samples", BANDS).alias("bits"), size.alias("class"),
                          F.posexplode(F.slice("samples", 1, BANDS)).alias("band", "key"))
             .withColumn("class", F.explode(F.array("class", F.col("class") + 1))))
    bands = bands.select("node", "bits", "band", F.xxhash64("band", "key", "class").alias("key"))
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    members = materialize(bands.join(shared, "key").select("key", "node", "bits", "n"))
    typical = members.groupBy("node").agg(F.sum("n").alias("typical"))
    centres = (members.join(typical, "node").groupBy("key")
               .agg(F.max(F.struct("typical", "node", "bits")).alias("centre"))
               .select("key", F.col("centre.node").alias("centre"), F.col("centre.bits").alias("centre_bits")))
    members = materialize(members.join(centres, "key"))
    compared = _compared(texts, members.where((F.col("node") != F.col("centre")) & _alike("bits", "centre_bits"))
                         .select(F.col("node").alias("a"), F.col("centre").alias("b")), rarity)
    similar = F.col("similarity") >= threshold - 1e-6
    links = compared.where(similar).select("a", "b")
    groups = components(links)

    known = materialize(_placed(members, groups, compared))
    apart = known.where(F.col("group") != F.col("main"))
    crowded = known.where((F.col("n") >= CROWD) & (F.col("group") == F.col("main")) & (F.col("node") != F.col("centre")))
    pivots = (crowded.groupBy("key", F.pmod(F.hash("node"), F.lit(PIVOTS)).alias("number"))
              .agg(F.min(F.struct("node", "bits")).alias("pivot")).select("key", F.col("pivot.node").alias("b"), F.col("pivot.bits").alias("bits_b")))
    first = apart.join(pivots, "key").where(_alike("bits", "bits_b")).select(F.col("node").alias("a"), "b")
    if not first.isEmpty():
        links = materialize(links.unionByName(_compared(texts, first, rarity).where(similar).select("a", "b")))
        groups = components(links)
        known = materialize(_placed(members, groups, compared))

    # Only bands with texts outside the main group are left to compare.
    open_keys = known.where(F.col("group") != F.col("main")).select("key").distinct()
    known = known.join(open_keys, "key", "left_semi")
    parities = F.slice("samples", BANDS + 4, len(LEVELS) * PARITIES).alias("parities")
    sketches = (known.groupBy("node").agg(F.collect_list("key").alias("keys"))
                .join(nodes.select("node", F.struct(F.get("samples", BANDS + 2).alias("weight"), parities).alias("sketch")), "node"))
    known = materialize(known.join(sketches, "node"))
    apart = known.where(F.col("group") != F.col("main")).select(
        "key", F.col("node").alias("a"), *[F.col(c).alias(f"{c}_a") for c in ("bits", "group", "far", "keys", "sketch")])
    near = F.coalesce(F.abs(F.col("far_a") - F.col("far")) <= 1 - threshold + 1e-4, F.lit(True))
    # Texts outside the main group meet from both sides, and texts that share bands in each: once is enough.
    once = (F.col("group") == F.col("main")) | (F.col("a") < F.col("b"))
    first_shared = F.col("key") == F.array_min(F.array_intersect("keys_a", "keys"))
    rest = (apart.join(known.withColumnRenamed("node", "b"), "key")
            .where((F.col("group_a") != F.col("group")) & (F.col("b") != F.col("centre")) & _alike("bits_a", "bits") & near
                   & once & first_shared & _differ_little("sketch_a", "sketch", threshold)))
    more = _compared(texts, rest.select("a", "b"), rarity).where(similar).select("a", "b")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    return (texts.select("id", "node").join(groups, "node", "left")
            .select("id", "node", F.coalesce("group", "node").alias("group")))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = THRESHOLD) -> DataFrame:
    """The group of every document: ``id_col`` and ``group_id``, the least id in the group.

    Null texts count as empty. Texts without words are grouped only if they are equal.
    One row is returned for each row, repeated ones included. Ids may be null; a group
    of only such ids has a null ``group_id``.
    """
    with arrow_batches(docs.sparkSession, BATCH), shuffles_freed(docs.sparkSession):
        ids = _grouped(docs, id_col, text_col, threshold)
    least = ids.groupBy("group").agg(F.min("id").alias("group_id"))
    return ids.join(least, "group").select(F.col("id").alias(id_col), "group_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             threshold: float = THRESHOLD) -> DataFrame:
    """One row of every group, that with the least id, with its columns unchanged.

    Ids may be repeated, also by unrelated texts, or null; null ids come last. Of rows
    equal in id and text any one is kept.
    """
    with arrow_batches(docs.sparkSession, BATCH), shuffles_freed(docs.sparkSession):
        ids = _grouped(docs, id_col, text_col, threshold)
    rows = ids.groupBy("group", "id", "node").agg(F.count(F.lit(1)).alias("n"))
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "node")).alias("first"))
    own_id, own_node, stays, own_text = free_names(docs.columns, "_id", "_node", "_stays", "_text")
    rows = rows.join(first, "group").select(
        F.col("id").alias(own_id), F.col("node").alias(own_node), "n",
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("node") == F.col("first.node"))).alias(stays))
    changed = materialize(rows.where(~F.col(stays) | (F.col("n") > 1)).drop("n"))
    text = F.md5(F.coalesce(text_col, F.lit("")))
    same = F.col(id_col).eqNullSafe(F.col(own_id)) & (text == F.col(own_node))
    kept = docs.join(changed, same, "left_anti")
    repeated = changed.where(stays)
    if repeated.isEmpty():
        return kept
    one = docs.join(repeated, same, "left_semi").withColumn(own_text, text).dropDuplicates([id_col, own_text])
    return kept.unionByName(one.drop(own_text))
