"""URL filter: rules on host and path, and logistic regression where no rule fits.

The regression works on hashed character n-grams of host and path. It is trained from
a small table of labelled URLs, so it carries what the labels say over to hosts and
paths that nobody listed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.features import bags, sums

SIZES = (2, 3, 4)
BITS = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        own = (host == rule.host) | host.endswith("." + rule.host)
        found = F.when(own & path.startswith(rule.path), F.lit(rule.name)).otherwise(found)
    return found


class UrlModel:
    """Logistic regression on hashed n-grams of host and path."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @staticmethod
    def texts(hosts, paths) -> list[str]:
        """One text for each URL. Its separators keep n-grams of host and path apart."""
        return [f".{h}\x01\x02\x03/{p}\x04" for h, p in zip(hosts, paths)]

    def score(self, hosts, paths) -> np.ndarray:
        """Probability that a URL is allowed."""
        total, count = sums(self.texts(hosts, paths), self.weights, SIZES, BITS)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def fit(labelled: DataFrame, most: int = 5000, epochs: int = 20, rate: float = 50.0) -> UrlModel:
    """Fit on URLs with columns ``host``, ``path`` and ``allow`` (boolean).

    Of a larger table, about ``most`` URLs are chosen by their hash. Repeated URLs
    count once. Without any labelled URL everything is allowed.
    """
    known = labelled.select("host", "path", "allow").dropna().distinct()
    count = known.count()
    draw = F.pmod(F.xxhash64("host", "path"), F.lit(1_000_000)) / 1_000_000
    table = (known.where(draw < min(1.0, most / max(count, 1))).toArrow()
             .sort_by([("host", "ascending"), ("path", "ascending"), ("allow", "ascending")]).to_pandas())
    weights, bias = np.zeros(1 << BITS, np.float32), 0.0 if len(table) else 10.0
    samples = bags(UrlModel.texts(table["host"], table["path"]), SIZES, BITS)
    labels = table["allow"].to_numpy(np.float32)
    rng, steps, done = np.random.default_rng(7), epochs * len(samples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            ids, shares = samples[i]
            error = 1 / (1 + np.exp(-(shares @ weights[ids] + bias))) - labels[i]
            step = rate * (1 - done / steps) * error
            weights[ids] -= step * shares
            bias -= 0.001 * step
            done += 1
    return UrlModel(weights, bias)


def allowed(model: UrlModel, host: Column, path: Column, spark) -> Column:
    """Probability that a URL is allowed, for columns of hosts and paths."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in series:
            yield pd.Series(shared.value.score(hosts, paths))

    return run(host, path)


def judge(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``allow_score`` to a table of pages.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits, else the
    model's. A null URL has an empty host and path. Columns of these names are replaced.
    """
    found = pages.withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})
    found = found.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = reduce(lambda rest, r: F.when(F.col("rule") == r.name, F.lit(r.allow)).otherwise(rest),
                     rules, F.lit(None).cast("boolean"))
    score = allowed(model, F.col("host"), F.col("path"), pages.sparkSession)
    found = found.withColumn("allow_score", score)
    return found.withColumn("verdict", F.when(F.coalesce(by_rule, F.col("allow_score") >= 0.5), "allow")
                            .otherwise("block"))
