"""Quality classifier: averaged subword embeddings with a softmax output.

Words and character n-grams are hashed into a table of learned vectors. A text is the
average of its features' vectors, and a softmax layer turns that into the probability
of good quality. The model is trained by stochastic gradient descent on a bounded
sample of labelled texts. For scoring, vectors and output layer are multiplied out
into one number per feature, so a score is an average of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.features import bags, sums

SIZES = (3, 4)
BITS = 18


class QualityModel:
    """Score of a text: the probability that its label is 1."""

    def __init__(self, vectors: np.ndarray, output: np.ndarray, bias: np.ndarray):
        self.weights = (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32)
        self.bias = float(bias[1] - bias[0])

    def score(self, texts: list[str]) -> np.ndarray:
        total, count = sums(texts, self.weights, SIZES, BITS, words=True)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def train(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8,
          epochs: int = 4, rate: float = 1.0, seed: int = 7) -> QualityModel:
    """Stochastic gradient descent, one text at a time, with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(samples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(samples)):
            ids, shares = samples[i]
            own = shares @ vectors[ids]
            logits = own @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= rate * (1 - done / steps)
            back = output @ error
            output -= np.outer(own, error)
            bias -= 0.1 * error
            # Spread over many features, a step would hardly move any: scale it by their share.
            vectors[ids] -= np.outer(shares / shares.max(), back)
            done += 1
    return QualityModel(vectors, output, bias)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", most: int = 4000) -> QualityModel:
    """Fit on at most about ``most`` labelled texts, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored, and so are labelled documents without a
    text. Without any labelled text every score is 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label"))
    count = known.count()
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    # The sample is bounded, so it may be sent to every task.
    sample = F.broadcast(known.where(draw < min(1.0, most / max(count, 1))))
    texts = docs.select(id_col, F.col(text_col).alias("_text")).join(sample, id_col).where(F.col("_text").isNotNull())

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = bags(list(batch["_text"]), SIZES, BITS, words=True)
            yield pd.DataFrame({"id": batch[id_col].astype(str), "label": batch["_label"],
                                "ids": [i for i, _ in found], "shares": [s for _, s in found]})

    table = (texts.mapInPandas(features, "id string, label int, ids array<int>, shares array<float>")
             .toArrow().sort_by("id"))
    samples = [(i.values.to_numpy(), s.values.to_numpy()) for i, s in zip(table["ids"], table["shares"])]
    return train(samples, table["label"].to_numpy())


def score(model: QualityModel, text: Column, spark) -> Column:
    """Probability of good quality for a text column; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series(shared.value.score([t or "" for t in texts]))

    return run(text)
