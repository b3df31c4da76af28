"""Words and their hashes, shared by the text operators.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. ``bytes.split`` cuts UTF-8 text at exactly these six characters.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import SparkSession

from keyed_analytics.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
SPACES = "\t\n\x0b\x0c\r "


#: Spark's own setting for the rows of a batch, and what texts need instead.
BATCH_SETTING, DEFAULT_ROWS, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"


def prepare_session(spark: SparkSession) -> None:
    """Make sure that ``spark`` has a shared work folder and sends texts to Python in small batches.

    10,000 web pages are too many for the memory of a Python worker. A batch size that the
    session has set itself stays.
    """
    work_root(spark)
    if spark.conf.get(BATCH_SETTING) == DEFAULT_ROWS:
        spark.conf.set(BATCH_SETTING, TEXT_ROWS)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for a null text."""
    return text.encode("utf-8").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, by start; empty for a shorter text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + n]
    return mixed(total)
