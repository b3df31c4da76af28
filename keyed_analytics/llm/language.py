"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each position a binary classifier tells the
languages with +1 from those with -1 by the character n-grams of a text. A text gets the
language whose codeword fits all answers best, so a few wrong answers don't change the
result. Answers count by how well their classifier separates the languages, and a text between two
codewords is flagged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.llm.text import prepare_session

GRAM = 3
SLOT_BITS = 15
#: Characters of a text that are hashed at once.
PIECE = 1 << 20
#: What the n-grams of one text add up to, so that long texts don't outweigh others.
TEXT_WEIGHT = 1_000_000
#: The answer of a classifier to an ordinary text of a language, in units of the loss.
SHARPNESS = 4.0
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Languages with their codewords, and for each position the weight of every n-gram and of the answer."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int, tries: int = 200) -> np.ndarray:
    """One row of +1 and -1 for each of ``n`` languages, far apart from each other.

    Few languages get every way to split them in two. More get a sample of such splits, the one
    of several whose closest rows differ most.
    """
    if n < 2:
        return np.ones((n, 1), np.int8)
    if n <= 6:
        splits = np.arange(1, 1 << (n - 1))
        return (1 - 2 * (splits >> np.arange(n)[:, None] & 1)).astype(np.int8)
    size, best, widest = math.ceil(12 * math.log2(n)), None, -1
    rng = np.random.default_rng(n)
    for _ in range(tries):
        codes = rng.integers(0, 2, (n, size)) * 2 - 1
        alike = codes @ codes.T - 2 * size * np.eye(n, dtype=int)
        apart = (size - alike.max()) // 2 if (abs(codes.sum(axis=0)) < n).all() else -1
        if apart > widest:
            best, widest = codes, apart
    return best.astype(np.int8)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def gram_slots(text: str) -> Iterator[np.ndarray]:
    """The table slots of all character n-grams of the lower-case text, a piece at a time.

    Characters below 128 that aren't letters count as one space each.
    """
    text = f" {text} "
    for start in range(0, len(text) - GRAM + 1, PIECE):
        piece = text[start:start + PIECE + GRAM - 1]
        marks = np.frombuffer(piece.lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
        marks[(marks < 97) | (marks > 122) & (marks < 128)] = 32
        code = np.zeros(max(0, len(marks) - GRAM + 1), np.uint64)
        for j in range(GRAM):
            code = code * np.uint64(0x110000) + marks[j:j + len(code)]
        yield ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def count_slots(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """How much of the n-grams of each language falls into each slot, over all texts; every text weighs the same."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["_lang"], batch["_text"]):
                seen = sum(np.bincount(slots, minlength=1 << SLOT_BITS) for slots in gram_slots(text))
                total = totals.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
                total += seen * TEXT_WEIGHT // max(1, seen.sum())
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "slot": slots.astype(np.int32), "weight": total[slots]})

    return (docs.select(F.col(lang_col).alias("_lang"), F.col(text_col).alias("_text"))
            .where("_lang IS NOT NULL AND _text <> ''")
            .mapInPandas(count, "lang string, slot int, weight long")
            .groupBy("lang", "slot").agg(F.sum("weight").alias("weight")))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all documents that have a text and a language.

    Counts are made in the tasks and added up by Spark. The driver gets a table of at most 32,768
    rows for each language.
    """
    prepare_session(docs.sparkSession)
    counts = count_slots(docs, text_col, lang_col).toPandas()
    languages = sorted(counts["lang"].unique())
    share = np.zeros((len(languages), 1 << SLOT_BITS))
    share[np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else [], counts["slot"]] = counts["weight"]
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((1 << SLOT_BITS, 1), np.float32), np.ones(1))
    share = (share + 1) / (share + 1).sum(axis=1, keepdims=True)
    plus, minus = (codes == 1).T.astype(float), (codes == -1).T.astype(float)
    ratio = np.log(plus @ share / plus.sum(axis=1, keepdims=True)) - np.log(minus @ share / minus.sum(axis=1, keepdims=True))
    usual = codes * (share @ ratio.T)  # the answer to an ordinary text of each language; right if positive
    scale = SHARPNESS / np.maximum(np.abs(usual).mean(axis=0), 1e-9)
    trust = np.clip(usual.min(axis=0) * scale, 1e-3, None)
    return LanguageModel(languages, codes, (ratio.T * scale).astype(np.float32), trust / trust.sum())


def decode(answers: np.ndarray, model: LanguageModel) -> tuple[str, float]:
    """The language whose codeword fits the answers best, and how far it is ahead of the next one, from 0 to 1."""
    loss = np.logaddexp(0, -model.codes * answers) @ model.trust
    order = np.argsort(loss, kind="stable")
    ahead = 1 - loss[order[0]] / loss[order[1]] if len(order) > 1 else 1.0
    return model.languages[order[0]], float(ahead)


def identify_languages(docs: DataFrame, model: LanguageModel, least_lead: float = 0.3, text_col: str = "text",
                       out_col: str = "language") -> DataFrame:
    """Add ``out_col``, a struct of ``lang``, ``score`` and ``ambiguous`` for each whole text.

    ``score`` is 0 between two languages and near 1 for a clear text; below ``least_lead`` a text is
    ambiguous. Texts that are null or have no letter are ``und`` with score 0, and so is every
    text if the model has no language. Other columns pass through; one named ``out_col`` is replaced.
    """
    prepare_session(docs.sparkSession)

    def identify(text: str | None) -> tuple[str, float]:
        if not model.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        seen = sum(np.bincount(slots, minlength=1 << SLOT_BITS) for slots in gram_slots(text))
        used = np.flatnonzero(seen)
        total, n = seen[used] @ model.weights[used], seen.sum()
        return decode(total / n, model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = pd.DataFrame([identify(text) for text in texts], columns=["lang", "score"])
            yield found.assign(ambiguous=found["score"] < least_lead)

    return docs.withColumn(out_col, languages(F.col(text_col)))
