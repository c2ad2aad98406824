"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaytide.llm.text import fresh

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_PER_LANGUAGE = 500
# How much more a window of a rare language may count than the average; without a limit a few windows drown all others.
HIGHEST_WEIGHT = 4.0
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """The bytes of a text in rows of 128, the last one filled with zeros."""
    raw = text.encode()
    return np.frombuffer(raw.ljust(-(-len(raw) // WINDOW) * WINDOW, b"\0"), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Filters of several widths over byte windows, max pooling and a softmax layer.

    A filter has a weight for every byte value at each of its places, so a convolution is a sum of look-ups.
    """

    languages: list[str]
    filters: list[np.ndarray]  # one array (width, 256, FILTERS) for each width
    dense: np.ndarray
    bias: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of each filter in each window, and where it is."""
        best, places = [], []
        for table in self.filters:
            n = WINDOW - len(table) + 1
            response = table[0][x[:, :n]]
            for j in range(1, len(table)):
                response += table[j][x[:, j:j + n]]
            at = response.argmax(1) if self.training else None
            places.append(at)
            best.append(response.max(1))
        return np.concatenate(best, 1), places

    training = False

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Softmax output for each window, computed 256 windows at a time."""
        out = [self._softmax(self.pooled(x[i:i + 256])[0]) for i in range(0, len(x), 256)]
        return np.concatenate(out)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.dense + self.bias
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    @classmethod
    def train(cls, texts: list[str], labels: list[str], epochs: int = 4, rate: float = 0.2, seed: int = 7) -> ByteNetwork:
        """Fit by stochastic gradient descent; only the winning place of each filter passes a gradient back."""
        rng = np.random.default_rng(seed)
        languages = sorted(set(labels))
        width = FILTERS * len(WIDTHS)
        net = cls(languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype("f4") for w in WIDTHS],
                  rng.normal(0, 0.1, (width, len(languages))).astype("f4"), np.zeros(len(languages), "f4"))
        rows = [windows(t) for t in texts]
        x = np.concatenate(rows)
        y = np.repeat([languages.index(v) for v in labels], [len(r) for r in rows])
        # Languages weigh the same, however many windows they have, unless one has very few.
        weight = np.minimum(len(y) / len(languages) / np.bincount(y, minlength=len(languages)), HIGHEST_WEIGHT)[y].astype("f4")
        net.training = True
        for epoch in range(epochs):
            step = rate / (1 + epoch)
            order = rng.permutation(len(x))
            for i in range(0, len(x), 64):
                batch = order[i:i + 64]
                pooled, places = net.pooled(x[batch])
                error = net._softmax(pooled)
                error[np.arange(len(batch)), y[batch]] -= 1
                error *= weight[batch, None] / len(batch)
                back = error @ net.dense.T
                net.dense -= step * pooled.T @ error
                net.bias -= step * error.sum(0)
                columns = np.arange(FILTERS)
                for k, (table, at) in enumerate(zip(net.filters, places)):
                    part = step * back[:, k * FILTERS:(k + 1) * FILTERS]
                    for j in range(len(table)):
                        np.subtract.at(table[j], (x[batch][np.arange(len(batch))[:, None], at + j], columns), part)
        net.training = False
        return net


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Fit a network to about ``per_language`` different texts of each language, chosen by hash; None without any.

    The sample bounds the rows that reach the driver; its texts are read whole. Copies of a text count once, so that
    a text in half of all rows neither fills the sample nor makes it larger. Null languages and texts without a letter
    teach nothing.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("h"))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_language / n))])
    sample = usable.where(F.pmod("h", F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]).dropDuplicates(["lang", "h"]).toPandas()
    sample = sample.sort_values(["h", "lang"])  # the same model whatever order the rows came in
    return ByteNetwork.train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def identify(text: Column, network: ByteNetwork | None) -> Column:
    """A struct of the likeliest language ``lang`` of each whole text and its mean probability ``score``.

    Null texts, texts without a letter and an untrained network give ``und`` with a score of 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [windows(t) for t in texts]
        starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
        mean = np.add.reduceat(network.probabilities(np.concatenate(rows)), starts) / np.array([len(r) for r in rows])[:, None]
        best = mean.argmax(1)
        return pd.DataFrame({"lang": np.array(network.languages, object)[best], "score": mean[np.arange(len(best)), best].astype("f8")})
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    # A text without a letter becomes a blank here, as Python columns are computed for every row.
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predict(F.when(has_letter, text).otherwise(" "))).otherwise(unknown)


def identify_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column of predictions (see :func:`identify`), and that column's name."""
    name = fresh(docs, "language")
    return docs.withColumn(name, identify(F.col(text), network)), name
