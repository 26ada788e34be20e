"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, read again from the start
once it is used up. A document's virtual finish time is the number of words that its
source has sent up to its end, divided by the source's target. Sorting all documents by
it and cutting the order at the total budget gives each source its share.

Only built-in functions are used. A source may hold most of all rows: its documents are
summed in buckets of their shuffled place, and no task sorts more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
REPEATS = 2  # most times that a document may be taken
BUCKET_ROWS = 10_000
EARLIER = (Window.unboundedPreceding, -1)
SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def word_count(text: Column) -> Column:
    """Words of a text, which blanks and line ends separate; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float, repeats: int = REPEATS) -> DataFrame:
    """Add ``target``: how many words each source gives to a mix of ``share`` times all words.

    ``sources`` has one row for each source, with ``source_size`` and ``weight``. Targets
    are in proportion to the weights, but no source gives more than ``repeats`` times its
    size; what it can't give, the others do.
    """
    most = F.col("source_size") * repeats
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", "source_size")
    left = F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(
        F.sum(most).over(fullest.rowsBetween(*EARLIER)), F.lit(0))
    open_weight = F.sum("weight").over(fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Words for each unit of weight if all sources before this one give all they can: this
    # rises until the first source that can give its share, and falls from there.
    levels = sources.withColumn("level", left / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.withColumn("target", F.least(most.cast("double"), level * F.col("weight"))).drop("level")


def mix(docs: DataFrame, weights: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", repeats: int = REPEATS, seed: int = 11) -> DataFrame:
    """How often each document goes into a mix of ``share`` times the words of all documents.

    ``weights`` holds ``source`` and a positive ``weight`` for every source, a null one
    included; documents of other sources are left out. Returns ``id_col``, ``source``,
    ``size``, ``source_size``, ``target`` and ``taken``, the words taken, which is a
    multiple of ``size``. Whole documents are taken, so a source may miss its target by
    about one document. Texts without words, null ones included, are never taken. Repeated rows
    count one by one, and the same input gives the same mix. Other columns are ignored.
    """
    text = F.col(text_col)
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).alias("place")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    named = weights.select(F.col("source").alias("named"), "weight")
    totals = materialize(targets(totals.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"), share, repeats)
                         .withColumn("buckets", F.ceil(F.col("n") / BUCKET_ROWS)))

    known = totals.select(F.col("source").alias("known"), "source_size", "target", "buckets")
    queued = sized.join(known, F.col("source").eqNullSafe(F.col("known"))).drop("known")
    queued = queued.withColumn("bucket", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * F.col("buckets")))
    bucket = ["source", "bucket"]
    before = queued.groupBy(bucket).agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("bucket").alias("at"),
        F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(*EARLIER)),
                   F.lit(0)).alias("before"))
    order = Window.partitionBy(bucket).orderBy("place", "id", "size").rowsBetween(*SO_FAR)
    sent = (queued.withColumn("sent", F.sum("size").over(order))
            .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
            .withColumn("sent", F.col("sent") + F.col("before")))
    sent = materialize(sent.select("id", "source", "size", "source_size", "target", "place", "sent"))

    def turn(copy: int) -> Column:
        """Place in the order of all documents; ``copy`` counts the earlier rounds of the source."""
        finish = (F.col("sent") + copy * F.col("source_size")) / F.col("target")
        return F.struct(finish.alias("finish"), F.col("place"), F.col("id"))

    turns = [turn(copy) for copy in range(repeats)]
    end = _first_beyond(sent.where("size > 0").select("size", F.explode(F.array(*turns)).alias("turn")),
                        share * (totals.agg(F.sum("source_size")).first()[0] or 0))
    times = sum((F.when(t < end, 1).otherwise(0) for t in turns), F.lit(0)) if end is not None else F.lit(repeats)
    return sent.select(F.col("id").alias(id_col), "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                       F.when(F.col("size") > 0, F.col("size") * times).otherwise(0).cast("long").alias("taken"))


def _first_beyond(turns: DataFrame, budget: float) -> Column | None:
    """The first ``turn`` at which the sizes so far exceed the budget; None if they never do."""
    ranged = materialize(turns.repartitionByRange("turn").withColumn("part", F.spark_partition_id()))
    parts = Window.orderBy("part").rowsBetween(*SO_FAR)
    full = (ranged.groupBy("part").agg(F.sum("size").alias("words")).withColumn("up_to", F.sum("words").over(parts))
            .where(F.col("up_to") > budget).orderBy("part").first())
    if full is None:
        return None
    sent = F.sum("size").over(Window.orderBy("turn").rowsBetween(*SO_FAR)) + (full.up_to - full.words)
    beyond = ranged.where(F.col("part") == full.part).select("turn", sent.alias("sent")).where(F.col("sent") > budget)
    [[end]] = beyond.agg(F.min("turn")).collect()
    types = turns.schema["turn"].dataType
    return F.struct(*[F.lit(end[f.name]).cast(f.dataType).alias(f.name) for f in types])
