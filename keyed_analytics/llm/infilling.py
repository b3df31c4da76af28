"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Cuts fall between units, a unit being a word with the blanks before it or blanks at the end. Two
hash draws give the ranks of the cuts among the units. An indexable skip list turns a rank into
a place in the text: each link of a lane knows how many units and how many characters it
passes, so a walk from the longest links down adds both up and stops exactly at the rank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyed_analytics.llm.text import prepare_session

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: Links of a lane that one link of the lane above passes.
STRIDE = 16
#: Open the prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


class UnitSkipList:
    """Finds the place of any unit boundary of a text in logarithmic time."""

    def __init__(self, text: str):
        ends = np.fromiter((m.end() for m in re.finditer(UNIT, text)), np.int64)
        lane = np.stack([np.ones(len(ends), np.int64), np.diff(ends, prepend=0)])
        self.units = len(ends)
        #: From single units up: two rows with the units and characters that each link passes.
        self.lanes = [lane]
        while lane.shape[1] > STRIDE:
            lane = np.add.reduceat(lane, np.arange(0, lane.shape[1], STRIDE), axis=1)
            self.lanes.append(lane)

    def place(self, rank: int) -> int:
        """The number of characters before the boundary that has ``rank`` units before it."""
        units = characters = link = 0
        for lane in reversed(self.lanes):
            link *= STRIDE
            while link < lane.shape[1] and units + lane[0, link] <= rank:
                units += int(lane[0, link])
                characters += int(lane[1, link])
                link += 1
        return characters


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the key and the seed alone; a null key draws like an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, percent: int = 50, spm_percent: int = 80, seed: int = 42,
                   marks: tuple[str, str, str] = MARKS, id_col: str = "doc_id", text_col: str = "text",
                   out_col: str = "infill") -> DataFrame:
    """Add ``out_col``, a struct with the rearranged text and where it was cut.

    ``percent`` of the documents are rearranged, ``spm_percent`` of these with the suffix first
    (form ``spm``), the others with the prefix first (``psm``). The rest stay ``plain``, as do
    null and empty texts and those that contain one of ``marks``; they have no ``prefix_chars`` and
    ``middle_chars``. A null text gives an empty one. Rows with one id draw alike. Other columns
    pass through; one named ``out_col`` is replaced.
    """
    prepare_session(docs.sparkSession)
    prefix_mark, suffix_mark, middle_mark = marks

    def rearrange(text: str, cut1: int, cut2: int, form: str) -> tuple:
        units = UnitSkipList(text)
        if form == "plain" or not text or any(mark in text for mark in marks):
            return units.units, "plain", None, None, text
        ranks = sorted((cut1 % (units.units + 1), cut2 % (units.units + 1)))
        start, end = map(units.place, ranks)
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if form == "psm":
            moved = (prefix_mark, prefix, suffix_mark, suffix)
        else:
            moved = (suffix_mark, suffix, prefix_mark, prefix)
        return units.units, form, start, end - start, "".join((*moved, middle_mark, middle))

    @F.pandas_udf("n_units long, form string, prefix_chars long, middle_chars long, text string")
    def infill(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = [rearrange(*row) for row in zip(*columns)]
            found = pd.DataFrame(rows, columns=["n_units", "form", "prefix_chars", "middle_chars", "text"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    cut1, cut2, chosen, order = _draws(F.col(id_col), seed)
    form = F.when(chosen % 100 >= percent, "plain").when(order % 100 < spm_percent, "spm").otherwise("psm")
    return docs.withColumn(out_col, infill(F.coalesce(text_col, F.lit("")), cut1, cut2, form))


def restored_text(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, from a rearranged one and its form alone."""
    parts = F.split(text, "|".join(rf"\Q{mark}\E" for mark in marks), -1)
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {name: F.concat(*[F.get(parts, F.lit(i)) for i in places]) for name, places in in_order.items()}
    return F.when(form == "psm", joined["psm"]).when(form == "spm", joined["spm"]).otherwise(text)
