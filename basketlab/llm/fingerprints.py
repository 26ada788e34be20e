"""Document fingerprints: one-permutation MinHash in built-in column functions.

Every shingle of five words is hashed once. The high bits of the hash choose a bin and
each bin keeps its smallest hash. An empty bin takes the value of the bin that comes
first in a random order of its own, so equal sets still agree in every bin. The lowest
four bits of each bin are stored, one hexadecimal digit each; as two different values
agree in them once in sixteen cases, likeness is corrected for that.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
DIGITS = "0123456789abcdef"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _hashes(words: Column) -> Column:
    """Hashes of all runs of five words; of all words if there are fewer."""
    def runs(each: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(each) - WORDS),
                           lambda i: F.xxhash64(*[F.get(each, i + k) for k in range(WORDS)]))

    return F.when(F.size(words) < WORDS, F.array(F.xxhash64(words))).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), runs))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: 128 hexadecimal digits.

    Words are what white space separates. Null counts as empty; texts without a word
    share one fingerprint.
    """
    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")

    def fill(least: Column) -> Column:
        def digit(bins: Column, number: Column) -> Column:
            # Bins by a hash that is random for each empty bin, with their own number in its low bits.
            ranked = F.transform(bins, lambda b: F.xxhash64(number, b).bitwiseAND(F.lit(-BINS)) + b)
            lender = F.array_min(ranked).bitwiseAND(F.lit(BINS - 1)).cast("int")
            own = F.array_position(bins, number)
            # A borrowed value is hashed again, or texts of a few words would have few digits.
            lent = F.xxhash64(F.get(least, (F.array_position(bins, lender) - 1).cast("int")), number)
            value = F.when(own > 0, F.get(least, (own - 1).cast("int"))).otherwise(lent)
            low = value.bitwiseAND(F.lit(15)).cast("int")
            return F.substring(F.lit(DIGITS), low + 1, F.lit(1))

        numbers = F.array(*[F.lit(i) for i in range(BINS)])
        return _let(F.transform(least, bin_of),
                    lambda bins: F.array_join(F.transform(numbers, lambda i: digit(bins, i)), ""))

    def smallest(hashes: Column) -> Column:
        return F.filter(hashes, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(hashes, i - 1))))

    words = F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\r\f\v")), r"\s+")
    return _let(words, lambda w: _let(F.sort_array(_hashes(w)), lambda h: _let(smallest(h), fill)))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    same = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), lambda x: x))
    chance = 1 / len(DIGITS)
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))


def _blocks(docs: DataFrame, id_col: str) -> tuple[list[int], Column]:
    """First ids of blocks of about equal size, and the number of the block that an id is in."""
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    shares = [k / count for k in range(count)]
    row = docs.agg(F.percentile_approx(id_col, shares, F.lit(20 * count)), F.min(id_col)).first()
    firsts = sorted({row[1], *row[0]}) if row[0] else [0]
    step = isqrt(len(firsts)) + 1
    groups = [firsts[at:at + step] for at in range(0, len(firsts), step)]

    def below(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: b <= F.col(id_col)))

    coarse = below(F.lit([g[0] for g in groups]))
    fine = below(F.get(F.array(*[F.lit(g) for g in groups]), coarse - 1))
    return firsts, (coarse - 1) * step + fine - 1


def with_next(docs: DataFrame, id_col: str, values: list[str]) -> DataFrame:
    """Add ``next_<value>`` columns: those of the row with the next id; after the last id, the first.

    Ids are integers; rows without one are left out. Rows are dealt out in blocks of
    neighbouring ids. The first row of a block also goes to the block before it, so
    every row finds its successor there. Equal ids follow each other by their values.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    firsts, block = _blocks(docs, id_col)
    begins = F.col(id_col).isin(firsts) if len(firsts) <= 100 else F.array_contains(F.lit(firsts), F.col(id_col))
    before = F.pmod(F.col("_block") - 1, F.lit(len(firsts)))
    places = F.when(begins, F.array(F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest")),
                                    F.struct(before.alias("block"), F.lit(True).alias("guest")))
                    ).otherwise(F.array(F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest"))))
    order = Window.partitionBy("_place.block").orderBy("_place.guest", id_col, *values)
    return (docs.withColumn("_block", block).withColumn("_place", F.explode(places))
            .withColumns({f"next_{v}": F.lead(v).over(order) for v in values})
            .where(~F.col("_place.guest")).drop("_block", "_place"))


def edited(text: Column, following: Column) -> Column:
    """The text with its last quarter replaced by as much of the beginning of another one."""
    quarter = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - quarter), F.substring(following, F.lit(1), quarter))
