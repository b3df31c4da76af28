"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Each feature is the presence of a short or a long character gram, hashed into a fixed table. Its value
is the log ratio of its document frequency in toxic and in clean training texts; a logistic
regression then learns how much to trust each ratio. The method combines the quick start of
naive Bayes with the calibration of a discriminative model, and needs no word list.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.llm.text import prepare_session

#: Lengths in UTF-8 bytes: the short gram finds word parts, the long one whole words and stems.
GRAMS = (5, 8)
TABLE_BITS = 22
#: Standard errors by which a gram's frequency must differ between the classes to be used.
LEAST_Z = 4.0


class ToxicityModel(NamedTuple):
    """The slots with a weight, their weights, and the score of a text that has none of them."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def gram_slots(text: str | None) -> np.ndarray:
    """The table slot of every character gram of the lower-case text, repeats included."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-8"), np.uint8).astype(np.uint64)
    found = []
    h, length = np.zeros(len(data), np.uint64), 0
    for size in GRAMS:
        n = max(0, len(data) - size + 1)
        h = h[:n]
        for j in range(length, size):
            h = h * np.uint64(0x100000001B3) + data[j:j + n]
        length = size
        found.append(((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
    return np.concatenate(found)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_model(texts: list[str | None], toxic: np.ndarray, steps: int = 300, ridge: float = 1e-3) -> ToxicityModel:
    """Fit on labelled texts; the model has only its intercept if a class is missing."""
    size = 1 << TABLE_BITS
    n1 = int(toxic.sum())
    n0 = len(toxic) - n1
    base_rate = ToxicityModel(np.empty(0, np.int32), np.empty(0), float(np.log((n1 + 0.5) / (n0 + 0.5))))
    if not n0 or not n1:
        return base_rate
    present = [np.unique(gram_slots(t)) for t in texts]
    seen = np.zeros((2, size), np.float32)
    for slots, label in zip(present, toxic):
        seen[int(label), slots] += 1
    ratio = np.log((seen[1] + 1) / (n1 + 2)) - np.log((seen[0] + 1) / (n0 + 2))
    share = (seen.sum(axis=0) + 1) / (n0 + n1 + 2)
    z = (seen[1] / n1 - seen[0] / n0) / np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    used = np.flatnonzero(np.abs(z) >= LEAST_Z)
    if not len(used):
        return base_rate
    column = np.full(size, -1, np.int32)
    column[used] = np.arange(len(used))
    picked = [c[c >= 0] for c in (column[s] for s in present)]
    doc = np.repeat(np.arange(len(picked)), [len(p) for p in picked])
    col = np.concatenate(picked)
    value, y = ratio[used][col], toxic.astype(float)
    balance = np.where(y == 1, 0.5 / n1, 0.5 / n0)  # both classes weigh the same
    w, b = np.full(len(used), 0.1), 0.0
    mean_w, mean_g2 = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        error = balance * (_logistic(np.bincount(doc, value * w[col], len(y)) + b) - y)
        g = np.append(np.bincount(col, value * error[doc], len(used)) + ridge * w, error.sum())
        mean_w = 0.9 * mean_w + 0.1 * g
        mean_g2 = 0.99 * mean_g2 + 0.01 * g * g
        move = 0.05 * (mean_w / (1 - 0.9 ** step)) / (np.sqrt(mean_g2 / (1 - 0.99 ** step)) + 1e-9)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel(used.astype(np.int32), w * ratio[used], float(b))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled documents of each class, chosen by a hash of their ids.

    The chosen ids are few enough to broadcast, and their texts are fitted in one task. Labels
    other than 0 and 1 are ignored. Without labels of both classes every text gets the base rate.
    """
    prepare_session(docs.sparkSession)
    chosen = None
    for label in (0, 1):
        rows = (labels.where(F.col(label_col) == label)
                .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).distinct()
                .orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
        chosen = rows if chosen is None else chosen.unionByName(rows)

    def fit(batches):
        rows = pd.concat([pd.DataFrame({"_text": [], "_toxic": []}), *batches])
        model = fit_model(list(rows["_text"]), rows["_toxic"].to_numpy(int))
        yield pd.DataFrame({"slots": [model.slots], "weights": [model.weights], "intercept": [model.intercept]})

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    ordered = texts.select("_text", "_toxic", "_id").repartition(1).sortWithinPartitions("_id", "_text", "_toxic")
    row = ordered.mapInPandas(fit, "slots array<int>, weights array<double>, intercept double").first()
    if row is None:  # no labels, so Spark has nothing to run
        return fit_model([], np.empty(0, int))
    return ToxicityModel(np.array(row["slots"], np.int32), np.array(row["weights"]), row["intercept"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add ``out_col``, the toxicity of each whole text from 0 to 1; null and empty texts score by the intercept.

    Other columns pass through; one named ``out_col`` is replaced.
    """
    prepare_session(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        used = np.zeros(1 << TABLE_BITS, bool)
        used[model.slots] = True

        def total(text: str | None) -> float:
            slots = gram_slots(text)
            hits = np.searchsorted(model.slots, np.unique(slots[used[slots]]))
            return float(model.weights[hits].sum()) + model.intercept

        for texts in batches:
            yield pd.Series(_logistic(np.array([total(t) for t in texts], float)))

    return docs.withColumn(out_col, score(F.col(text_col)))
