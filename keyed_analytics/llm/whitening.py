"""Whitening of embeddings: directions of equal spread and no correlation, from an exact covariance.

Entries are rounded down to steps of 1/256, so their sums and products are whole numbers. These
come from bit planes: a block of vectors is turned into one bit string for each dimension and
bit, 64 vectors a word, and the number of ones that two strings share is a part of their
dimensions' product sum, weighted by a power of two. Blocks add up without rounding, so
neither their order nor their number changes the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.llm.text import prepare_session

STEPS = 256
#: Entries that are turned into bit planes at once.
BLOCK_CELLS = 1 << 22
#: Eigenvalues below this share of the largest are taken as zero.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """What ``fit_whitening`` learnt; ``components`` and ``variances`` fall by variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit ``b`` of all rows of column ``i`` as one row of 64-bit words, at ``[b, i]``; ``values`` are unsigned."""
    n, size = values.shape
    planes = []
    for bit in range(int(values.max(initial=0)).bit_length()):
        ones = np.packbits((values >> np.uint64(bit)).astype(np.uint8).T & 1, axis=1)
        planes.append(np.ascontiguousarray(np.pad(ones, ((0, 0), (0, -ones.shape[1] % 8)))).view(np.uint64))
    return np.array(planes, np.uint64).reshape(len(planes), size, -(-n // 64))


def product_sums(values: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The exact sum of each column of whole numbers, and of the products of any two columns."""
    n, size = values.shape
    least = values.min(axis=0)
    planes = bit_planes(values.astype(np.uint64) - least.astype(np.uint64))  # never negative, so wrapping is harmless
    ones = np.bitwise_count(planes).sum(axis=2, dtype=np.int64)
    flat = planes.reshape(len(planes) * size, planes.shape[2])
    shifted, products = np.zeros(size, object), np.zeros((size, size), object)
    for bit, of_dimension in enumerate(planes):
        shifted = shifted + (ones[bit].astype(object) << bit)
        shared = np.array([np.bitwise_count(flat & row).sum(axis=1, dtype=np.int64) for row in of_dimension])
        for other, counts in enumerate(shared.reshape(size, len(planes), size).transpose(1, 0, 2)):
            products = products + (counts.astype(object) << (bit + other))
    base = least.astype(object)
    products = products + np.outer(base, shifted) + np.outer(shifted, base) + n * np.outer(base, base)
    return list(shifted + n * base), products


def _digits(number: int) -> list[int]:
    """The digits of a whole number to the base 2^32, lowest first; the last one has the sign."""
    found = []
    while not -2 ** 31 <= number < 2 ** 31:
        found.append(number & 0xFFFFFFFF)
        number >>= 32
    return [*found, number]


def _block_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Product sums of blocks of vectors as rows (i, j, digit, part). Row (-1, -1) counts, rows (-1, j) add up vectors."""
    held, rows = [], 0

    def sums() -> pd.DataFrame:
        values = np.concatenate(held)
        totals, products = product_sums(values)
        found = [(-1, -1, len(values)), *((-1, j, total) for j, total in enumerate(totals))]
        found += [(i, j, products[i, j]) for i in range(len(totals)) for j in range(i, len(totals))]
        return pd.DataFrame([(i, j, place, part) for i, j, number in found for place, part in enumerate(_digits(int(number)))],
                            columns=["i", "j", "digit", "part"])

    for batch in batches:
        if len(batch):
            held.append(np.stack(batch["_x"].to_numpy()).astype(np.int64))
            rows += len(batch)
            if rows * held[0].shape[1] >= BLOCK_CELLS:
                yield sums()
                held, rows = [], 0
    if held:
        yield sums()


def stepped(vectors: DataFrame, vector_col: str = "embedding", out_col: str = "_x") -> DataFrame:
    """Add each vector in whole steps of 1/256; rows without a vector or with null or non-finite entries go."""
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return (vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
            .withColumn(out_col, F.transform(vector_col, lambda c: F.floor(c.cast("double") * STEPS))))


def fit_whitening(distinct: DataFrame, count: int) -> Whitening | None:
    """Learn up to ``count`` components from vectors of whole numbers (column ``_x``); none from an empty table.

    The driver gets one row for each two dimensions, whatever the number of vectors.
    """
    parts = (distinct.mapInPandas(_block_sums, "i int, j int, digit int, part long")
             .groupBy("i", "j", "digit").agg(F.sum("part").alias("part")).toPandas())
    numbers: dict[tuple[int, int], int] = defaultdict(int)
    for i, j, digit, part in parts.itertuples(index=False):
        numbers[i, j] += int(part) << (32 * int(digit))
    n = numbers.pop((-1, -1), 0)
    if not n:
        return None
    sums = [numbers[-1, j] for j in range(sum(i == -1 for i, _ in numbers))]
    covariance = np.empty((len(sums), len(sums)))
    for i, at_i in enumerate(sums):
        for j in range(i, len(sums)):
            # Centred as whole numbers, then rounded once.
            covariance[i, j] = covariance[j, i] = Fraction(n * numbers[i, j] - at_i * sums[j], n * n)
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components[:, ::-1]
    total = variances.sum()
    return Whitening(n, sums, components[:, :count], variances[:count], variances[:count] / total if total > 0 else variances[:count] * 0)


def _centred(values: np.ndarray, model: Whitening) -> np.ndarray:
    """``n * x - sums`` for each vector, exact: in 64 bits where these are enough."""
    most = model.n * max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0)))) + max(map(abs, model.sums))
    kind = np.int64 if most < 2 ** 63 else object
    return model.n * values.astype(kind) - np.array(model.sums, kind)


def _square_sums(centred: np.ndarray) -> list[int]:
    most = max(abs(int(centred.max(initial=0))), abs(int(centred.min(initial=0))))
    exact = centred if most * most * centred.shape[1] < 2 ** 63 else centred.astype(object)
    return (exact * exact).sum(axis=1).tolist()


def whiten(vectors: DataFrame, count: int = 4, vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their ``count`` directions of largest variance, each scaled to variance 1.

    Returns the rows that have a vector of finite entries, with three columns more (any of these
    names are replaced):

    - ``whitened``: for each component its number from 1, the projection (null if the component has no
      variance) and its share of the total variance;
    - ``deviation``: the squared distance from the mean, times the square of ``n``, exact (null beyond 38 digits);
    - ``n`` and ``identity_error``: the number of different vectors, which the components are fitted on, and
      how far the covariance of their projections is from the identity at most.

    Copies of a vector count once, so a text that was loaded often doesn't bend the space. Vectors
    must have one length; those of another length than most (the longer, if as many) are left out.
    """
    spark = vectors.sparkSession
    prepare_session(spark)
    usable = stepped(vectors, vector_col)
    distinct = usable.select("_x").distinct().checkpoint()
    lengths = distinct.groupBy(F.size("_x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    distinct = distinct.where(F.size("_x") == size)
    model = fit_whitening(distinct, count)
    numbers = range(min(count, size)) if model else []
    scaled = [i for i in numbers if model.variances[i] > LEAST_SHARE * model.variances[0]]
    scale = np.array([1 / np.sqrt(model.variances[i]) if i in scaled else np.nan for i in numbers])

    @F.pandas_udf("projected array<double>, deviation decimal(38,0)")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                yield pd.DataFrame({"projected": [], "deviation": []})
                continue
            centred = _centred(np.stack(batch.to_numpy()), model)
            projected = (centred / model.n).astype(float) @ model.components * scale
            yield pd.DataFrame({"projected": list(projected),
                                "deviation": [Decimal(d) if d < 10 ** 38 else None for d in _square_sums(centred)]})

    if not numbers:
        return usable.limit(0).select("*", F.expr("CAST(NULL AS array<struct<component: int, value: double, explained: double>>) AS whitened"),
                                      F.expr("CAST(NULL AS decimal(38,0)) AS deviation"), F.lit(0).cast("long").alias("n"),
                                      F.lit(0.0).alias("identity_error")).drop("_x")

    # The spread is measured on the projections themselves, not derived from the model.
    fitted = distinct.select(project("_x")["projected"].alias("p"))
    pairs = [(i, j) for i in scaled for j in scaled if i <= j]
    spread = fitted.select([F.covar_pop(F.col("p")[i], F.col("p")[j]) for i, j in pairs]).first() if pairs else []
    error = max((abs(value - (i == j)) for (i, j), value in zip(pairs, spread)), default=0.0)
    components = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.nanvl(F.col("_p.projected")[i], F.lit(None)).alias("value"),
                                    F.lit(float(model.explained[i])).alias("explained")) for i in numbers])
    return (usable.where(F.size("_x") == size).withColumn("_p", project("_x"))
            .withColumns({"whitened": components, "deviation": F.col("_p.deviation"), "n": F.lit(model.n),
                          "identity_error": F.lit(float(error))})
            .drop("_x", "_p"))
