"""Line-first cleaning: judge every line, drop the failures, then reject documents that lost too much.

Web text mixes prose with menus, symbol noise and legal footers. Judging lines first keeps
the prose of a page whose menu is bad, and the share of lost text tells pages that are
mostly noise from pages with a little of it.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.llm.text import SPACES, prepare_session, words_of

SYMBOLS = "#*$%&|<>"
NOISE = re.compile(r"[#*$%&|<>~^{}\\!?]")
MENU_BREAK = re.compile(r"\x20(?:\||>|»|·|•|/)\x20")
# Phrases of page furniture, lower case.
BOILERPLATE = ("all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
               "accept cookies", "enable javascript", "subscribe to our newsletter", "sign up for our",
               "click here to", "share on facebook", "powered by", "skip to content", "back to top")
FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, text_kept double"


def line_fails(line: str) -> bool:
    """True for a line of symbol noise, a menu, or page furniture."""
    marks = len(NOISE.findall(line))
    if marks >= 3:
        n = len(line.split())
        if marks > 0.3 * n:
            return True
    breaks = len(MENU_BREAK.findall(line))
    if breaks >= 3 and len(line.split()) <= 5 * (breaks + 1):
        return True
    if len(line) < 300:
        low = line.lower()
        return any(phrase in low for phrase in BOILERPLATE)
    return False


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words covered by ``size``-word windows that occur twice or more in the list."""
    if len(words) <= size:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    key = codes[:len(words) - size + 1]
    for j in range(1, size):  # renumbered after each word, so that keys can't overflow
        key = np.unique(key * len(ids) + codes[j:j + len(key)], return_inverse=True)[1]
    again = np.bincount(key)[key] > 1
    covered = np.zeros(len(words), bool)
    for j in range(size):
        covered[j:j + len(key)] |= again
    return int(covered.sum())


def line_figures(text: str | None) -> tuple[int, int, int, int, int, float]:
    """The counts of one text and the share of its characters in lines that pass."""
    words = words_of(text)
    if not words:
        return 0, 0, 0, 0, 0, 0.0
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    total = sum(map(len, lines))
    kept = sum(len(line) for line in lines if not line_fails(line))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_window_words(words), kept / total)


def passing_lines(text: str | None) -> str:
    """The text without the lines that fail."""
    return "\n".join(line for line in (text or "").split("\n") if not line_fails(line))


def clean_by_line(docs: DataFrame, text_col: str = "text", clean_col: str | None = "clean_text", least_kept: float = 0.7,
                  least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Add the counts of each text, ``base_failed``, ``kept`` and, unless null, ``clean_col``.

    ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` of them in
    repeated three-word windows. ``kept``: not failed, and the lines that pass hold at least
    ``least_kept`` of the text. Null, empty and blank texts have zero words and are not kept.
    Columns of the input with the same names as these are replaced.
    """
    prepare_session(docs.sparkSession)

    @F.pandas_udf(f"struct<{', '.join(f.replace(' ', ':') for f in FIELDS.split(', '))}>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([line_figures(t) for t in texts], columns=[f.split()[0] for f in FIELDS.split(", ")])

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(passing_lines)

    figures = [f.split()[0] for f in FIELDS.split(", ")]
    found = docs.withColumn("_figures", measure(F.col(text_col)))
    if clean_col:
        found = found.withColumn(clean_col, clean(F.col(text_col)))
    found = found.withColumns({c: F.col("_figures")[c] for c in figures}).drop("_figures")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (found.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("text_kept") >= least_kept)))
