"""Characters as symbols, and what a character costs after the three before it.

Characters fall into a fixed alphabet of 48 symbols, so a model of four characters never holds more
than 48^4 probabilities, whatever the size of the corpus, and each task can look them up
locally. It is the base of the model of longer n-grams in ``perplexity``, whose size grows with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
SYMBOLS = 48
#: Bytes of a text that are turned into codes at once.
PIECE = 1 << 20


def _symbol_table() -> np.ndarray:
    """The symbol of each byte: a class for each small letter and common mark, shared classes for the rest."""
    groups = [" \t\v\f\r", "\n", *"abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
              ".", ",", "'\"`", "-_", "|", "#*$%&<>~^=+\\@", "!?", ":;", "()[]{}/"]
    table = np.full(256, len(groups), np.int32)
    for symbol, group in enumerate(groups):
        table[list(group.encode())] = symbol
    table[0x80:0xC0] = len(groups) + 1 + np.arange(64) // 16  # later bytes of a character
    table[0xC0:0xC4] = len(groups) + 5  # first byte of an accented Latin letter
    table[0xC4:] = len(groups) + 6
    return table


TABLE = _symbol_table()


def gram_codes(text: str | None, order: int) -> Iterator[np.ndarray]:
    """The n-gram that ends at each byte of a text and at its end, as numbers to the base ``SYMBOLS``, a piece at a time.

    Line feeds stand before the text and close it; a null or empty text has no n-grams.
    """
    if not text:
        return
    data = b"\n" * (order - 1) + text.encode("utf-8") + b"\n"
    for start in range(0, len(data) - order + 1, PIECE):
        symbols = TABLE[np.frombuffer(data, np.uint8, min(PIECE + order - 1, len(data) - start), start)].astype(np.int64)
        code = np.zeros(len(symbols) - order + 1, np.int64)
        for j in range(order):
            code = code * SYMBOLS + symbols[j:j + len(code)]
        yield code


def with_discounts(tallies: DataFrame) -> DataFrame:
    """Add ``freed`` to counts ``n`` of each ``level``: what modified Kneser-Ney smoothing takes off.

    One, two, and three or more occurrences are discounted by their own amounts.
    """
    once, twice, thrice, four = (F.sum((F.col("n") == k).cast("double")) for k in (1, 2, 3, 4))
    kept = F.try_divide(once, once + 2 * twice)

    def discount(k: int, rarer, commoner):
        amount = k - (k + 1) * kept * F.try_divide(commoner, rarer)
        return F.greatest(F.lit(0.1), F.coalesce(amount, F.lit(k / 2))).alias(f"_d{k}")

    amounts = tallies.groupBy("level").agg(discount(1, once, twice), discount(2, twice, thrice), discount(3, thrice, four))
    freed = F.when(F.col("n") == 1, F.col("_d1")).when(F.col("n") == 2, F.col("_d2")).otherwise(F.col("_d3"))
    return (tallies.join(F.broadcast(amounts), "level")  # one row for each level
            .withColumn("freed", freed).drop("_d1", "_d2", "_d3"))


def kneser_ney_shares(counts: DataFrame) -> DataFrame:
    """For each n-gram of each level: its discounted share of its context, and what the context leaves to shorter ones.

    The highest level uses counts. Lower levels count the different symbols seen before the
    n-gram.
    """
    size = F.lit(SYMBOLS).cast("double")
    shorter = (counts.select(F.explode(F.array(*[F.lit(k) for k in range(1, ORDER)])).alias("level"), "gram")
               .select("level", (F.col("gram") % F.pow(size, F.col("level") + 1)).cast("int").alias("longer")).distinct()
               .groupBy("level", (F.col("longer") % F.pow(size, F.col("level"))).cast("int").alias("gram"))
               .agg(F.count("*").alias("n")))
    tallies = shorter.unionByName(counts.select(F.lit(ORDER).alias("level"), "gram", "n")).checkpoint()
    rows = with_discounts(tallies).withColumn("context", F.floor(F.col("gram") / SYMBOLS))
    totals = rows.groupBy("level", "context").agg(F.sum("n").alias("total"), F.sum("freed").alias("left"))
    return (rows.join(totals, ["level", "context"])
            .select("level", "gram", "context", ((F.col("n") - F.col("freed")) / F.col("total")).alias("share"),
                    (F.col("left") / F.col("total")).alias("rest")))


def symbol_chances(counts: DataFrame) -> np.ndarray:
    """The chance of each n-gram's last symbol after the others, from counts ``n`` of each ``gram``.

    Without any, all symbols are equally likely. The table that comes back to the driver has at most
    48^4 rows.
    """
    shares = kneser_ney_shares(counts).toArrow().to_pandas()
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for level in range(1, ORDER + 1):
        rows = shares[shares["level"] == level]
        share, rest = np.zeros(SYMBOLS ** level), np.ones(SYMBOLS ** (level - 1))
        share[rows["gram"]] = rows["share"]
        rest[rows["context"]] = rows["rest"]
        # The shorter n-gram drops the first symbol, so the lower table repeats for each first symbol.
        chance = share + np.repeat(rest, SYMBOLS) * np.tile(chance, len(share) // len(chance))
    return np.maximum(chance, 1e-12).astype(np.float32)
