"""Document quality as perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each character from the six before it, then from the three before it. The
counts of the long n-grams grow with the trusted text. They are sharded by context, so a shard has all
that its contexts need, and never come together in one place.

Documents are joined to the counts without being moved. Each group of documents, which is a
split of their files, asks the shards for the different n-grams in it. The answers are stored for
the group, and its documents are read again and add up their costs. N-grams travel as sorted, compressed
numbers of about a byte each. A text that is copied often, or an n-gram in every document, is asked for
once by each group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.llm.joins import sized
from keyed_analytics.llm.spelling import ORDER, SYMBOLS, gram_codes, symbol_chances
from keyed_analytics.llm.text import mixed, prepare_session
from keyed_analytics.llm.token_store import open_folder
from keyed_analytics.session import new_run_dir

#: Characters of a long n-gram. Its code stays below 48^7, or 2^40.
LONG = 7
#: Parts of a bit in which costs are stored, so that sums don't depend on their order.
STEPS = 1024
#: Characters after which the n-grams of a task are merged, and documents whose costs are added up at once.
MERGE_AFTER = 1 << 21
ROWS_AT_ONCE = 200
#: One in so many trusted documents sets the thresholds instead of teaching the model.
HELD_OUT = 5
#: Bytes of usual cost that each text starts with, so that a few rare words don't condemn a short one.
PRIOR_BYTES = 100


class LanguageModel(NamedTuple):
    """Long n-grams with their counts in shards, what smoothing takes off counts of 1, 2 and more, and the short model."""

    counts: DataFrame
    shards: int
    discounts: tuple[float, float, float]
    short: np.ndarray


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: equal bytes of all numbers lie together."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, n * 8, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _merged(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams in order, and their counts added up."""
    grams, counts = map(np.concatenate, zip(*parts))
    found, which = np.unique(grams, return_inverse=True)
    return found, np.bincount(which, counts, len(found)).astype(np.int64)


def distinct_grams(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The different long n-grams of texts in order, and how often they occur."""
    parts, fresh, held = [(np.empty(0, np.int64), np.empty(0, np.int64))], [], 0
    for text in texts:
        for codes in gram_codes(text, LONG):
            fresh.append(codes)
            held += len(codes)
            if held >= MERGE_AFTER:
                parts = [_merged([*parts, np.unique(np.concatenate(fresh), return_counts=True)])]
                fresh, held = [], 0
    return _merged([*parts, np.unique(np.concatenate(fresh), return_counts=True)]) if fresh else parts[0]


def _by_shard(grams: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Which of ``grams`` each shard has: all those of a context are in one."""
    shard = mixed((grams // SYMBOLS).astype(np.uint64)) % np.uint64(shards)
    for number in np.unique(shard):
        yield int(number), np.flatnonzero(shard == number)


SHARD_ROWS = "shard int, size int, grams binary, counts binary"


def count_grams(texts: DataFrame, shards: int) -> DataFrame:
    """The long n-grams of all ``_text`` with their counts, one row or none for each shard."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, counts = distinct_grams(text for batch in batches for text in batch["_text"])
        for shard, rows in _by_shard(grams, shards):
            yield pd.DataFrame([(shard, len(rows), packed(np.diff(grams[rows], prepend=0)), packed(counts[rows]))],
                               columns=["shard", "size", "grams", "counts"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, total = None, None
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            part = np.cumsum(unpacked(row.grams, row.size)), unpacked(row.counts, row.size)
            if row.shard != shard:
                if total:
                    yield whole(shard, *total)
                shard, total = row.shard, part
            else:
                total = _merged([total, part])
        if total:
            yield whole(shard, *total)

    def whole(shard: int, grams: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame([(shard, len(grams), packed(np.diff(grams, prepend=0)), packed(counts))], columns=["shard", "size", "grams", "counts"])

    return (texts.mapInPandas(count, SHARD_ROWS).repartition("shard").sortWithinPartitions("shard").mapInPandas(merge, SHARD_ROWS))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What modified Kneser-Ney smoothing takes off counts of 1, 2, and 3 or more, from how many n-grams have each count."""
    kept = n1 / (n1 + 2 * n2) if n1 + n2 else 0.5
    amounts = [k - (k + 1) * kept * more / these if these else k / 2 for k, these, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return tuple(max(0.1, amount) for amount in amounts)


def fit_language_model(trusted: DataFrame, text_col: str = "text") -> LanguageModel:
    """Fit the model on every text of ``trusted``; without any, all characters cost the same.

    The short model learns from how many different long n-grams end in each short one.
    """
    spark = trusted.sparkSession
    prepare_session(spark)
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "gram-counts")
    count_grams(trusted.select(F.col(text_col).alias("_text")), shards).write.parquet(path)
    counts = spark.read.schema(SHARD_ROWS).parquet(path)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            endings, n = np.unique(np.cumsum(unpacked(row.grams, row.size)) % SYMBOLS ** ORDER, return_counts=True)
            seen = np.bincount(np.minimum(unpacked(row.counts, row.size), 5), minlength=6)[1:5]
            # Below zero: how many n-grams occur once, twice, ...
            yield pd.DataFrame({"gram": np.append(endings, [-1, -2, -3, -4]), "n": np.append(n, seen)})

    summary = counts.mapInPandas(summarise, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    seen = dict(summary.where("gram < 0").collect())
    return LanguageModel(counts, shards, _discounts(*(seen.get(-k, 0) for k in (1, 2, 3, 4))), symbol_chances(summary.where("gram >= 0")))


def gram_costs(asked: np.ndarray, grams: np.ndarray, counts: np.ndarray, discounts: tuple[float, float, float], short: np.ndarray) -> np.ndarray:
    """What the last character of each n-gram costs after the others, in 1/1024 bits, by a shard's n-grams and counts."""
    chance, context = short[asked % SYMBOLS ** ORDER].astype(float), asked // SYMBOLS
    if len(grams):
        freed = np.array((0.0, *discounts))[np.minimum(counts, 3)]
        contexts, first = np.unique(grams // SYMBOLS, return_index=True)
        total, left = np.add.reduceat(counts, first), np.add.reduceat(freed, first)
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        known = contexts[at] == context
        chance[known] *= (left / total)[at[known]]
        place = np.minimum(np.searchsorted(grams, asked), len(grams) - 1)
        seen = grams[place] == asked
        chance[seen] += (counts - freed)[place[seen]] / total[at[seen]]
    return np.minimum(np.round(-STEPS * np.log2(chance)), 65535).astype(np.int64)


def text_costs(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``_bits`` that all characters of ``_text`` with one ``_id`` cost, and their ``_size`` in bytes, ends included.

    Documents are read twice. Groups are splits of their files, or one group if they don't come
    from files. If a group has other n-grams the second time, the job fails.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    shards, discounts = model.shards, model.discounts
    short = spark.sparkContext.broadcast(model.short)  # 21 MB at any corpus size
    path = new_run_dir(spark, "gram-costs")
    grouped = docs.select("_id", F.xxhash64(F.input_file_name(), F.input_file_block_start()).alias("_group"), "_text")

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
        for batch in batches:
            group = batch["_group"].to_numpy()
            bounds = np.unique([*range(0, len(group), ROWS_AT_ONCE), *(np.flatnonzero(np.diff(group)) + 1), len(group)])
            for start, end in zip(bounds, bounds[1:]):
                yield int(group[start]), batch.iloc[start:end]

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, parts in groupby(runs(batches), lambda run: run[0]):
            grams, _ = distinct_grams(text for _, rows in parts for text in rows["_text"])
            for shard, rows in _by_shard(grams, shards):
                yield pd.DataFrame([(shard, group, len(rows), packed(np.diff(grams[rows], prepend=0)))], columns=["shard", "_group", "size", "grams"])

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, known = None, None
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            if row.shard != shard:
                shard, known = row.shard, (np.empty(0, np.int64), np.empty(0, np.int64))
            grams = np.cumsum(unpacked(row.grams, row.size))
            if row.counts is not None:
                known = grams, unpacked(row.counts, row.size)
            else:
                yield pd.DataFrame([(row.asker, row.size, row.grams, packed(gram_costs(grams, *known, discounts, short.value)))],
                                   columns=["asker", "size", "grams", "costs"])

    asked = grouped.select("_group", "_text").mapInPandas(ask, "shard int, _group long, size int, grams binary")
    rows = (model.counts.select("shard", F.lit(0).cast("long").alias("asker"), "size", "grams", "counts")
            .unionByName(asked.select("shard", F.col("_group").alias("asker"), "size", "grams", F.lit(None).cast("binary").alias("counts"))))
    (rows.repartition("shard").sortWithinPartitions("shard", F.col("counts").isNull())
     .mapInPandas(answer, "asker long, size int, grams binary, costs binary")
     .repartition("asker").sortWithinPartitions("asker").write.partitionBy("asker").parquet(path))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(path)
        group, grams, costs = None, None, None
        for number, rows in runs(batches):
            if number != group:
                group, (grams, costs) = number, stored_costs(files, f"{root}/asker={number}")
            codes = [list(gram_codes(text, LONG)) for text in rows["_text"]]
            sizes = [sum(map(len, pieces)) for pieces in codes]
            bits = np.zeros(len(sizes))
            if any(sizes):
                found, which = np.unique(np.concatenate([piece for pieces in codes for piece in pieces]), return_inverse=True)
                place = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
                if not len(grams) or (grams[place] != found).any():
                    raise RuntimeError("the documents changed while they were scored")
                total = np.append(0, np.cumsum(costs[place][which]))
                bits = np.diff(total[np.append(0, np.cumsum(sizes))]) / STEPS
            yield pd.DataFrame({"_id": rows["_id"].to_numpy(), "_bits": bits, "_size": sizes})

    def stored_costs(files, folder: str) -> tuple[np.ndarray, np.ndarray]:
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        parts = [row for info in found if info.path.endswith(".parquet")
                 for row in pq.read_table(info.path, filesystem=files, partitioning=None).to_pylist()]
        if not parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        grams = np.concatenate([np.cumsum(unpacked(part["grams"], part["size"])) for part in parts])
        costs = np.concatenate([unpacked(part["costs"], part["size"]) for part in parts])
        order = np.argsort(grams)
        return grams[order], costs[order]

    return (grouped.mapInPandas(add_up, "_id long, _bits double, _size long")
            .groupBy("_id").agg(F.sum("_bits").alias("_bits"), F.sum("_size").alias("_size")))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = 0.999, allowance: float = 1.05) -> DataFrame:
    """Add ``perplexity``, ``threshold`` and ``kept`` to ``docs``, replacing columns of these names.

    ``trusted_ids`` names documents of good text. One in ``HELD_OUT`` of them, picked by a hash of
    the id, is kept from the language model and sets the thresholds, as text that the model knows
    costs less than good text it hasn't seen. A language's threshold is the given quantile of their
    perplexity, times ``allowance``. A language without such documents, or null, takes the
    threshold of all of them; without any, everything is kept.

    Perplexity is 2 to the mean bits that a byte of the whole text costs; null and empty texts
    have the usual one. Rows with equal ids are judged as one text.
    """
    prepare_session(docs.sparkSession)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63))
    rows = docs.select(key.alias("_id"), F.col(lang_col).alias("_of"), F.col(text_col).alias("_text"))
    trusted = sized(trusted_ids.select(key.alias("_id")).distinct().checkpoint())
    good = rows.join(trusted, "_id", "left_semi")
    unseen = F.pmod(F.xxhash64("_id"), F.lit(HELD_OUT)) == 0
    costs = sized(text_costs(rows, fit_language_model(good.where(~unseen), "_text")).checkpoint())

    held_out = good.where(unseen).select("_id", "_of").distinct().join(costs, "_id").checkpoint()
    bits, size = held_out.agg(F.sum("_bits"), F.sum("_size")).first()
    usual = bits / size if size else float(np.log2(SYMBOLS))
    mean_bits = (F.col("_bits") + usual * PRIOR_BYTES) / (F.col("_size") + PRIOR_BYTES)
    perplexity = F.round(F.pow(F.lit(2.0), mean_bits), 9)  # sums may differ in their last digits
    limit = F.percentile_approx(perplexity, quantile, 10_000) * allowance
    overall = held_out.agg(limit).first()[0]
    own = sized(held_out.where("_of IS NOT NULL").groupBy("_of").agg(limit.alias("_own")).checkpoint())

    return (docs.withColumn("_key", key).join(costs, F.col("_key") == F.col("_id")).withColumn("perplexity", perplexity)
            .join(own, F.col(lang_col) == F.col("_of"), "left")
            .withColumn("threshold", F.coalesce("_own", F.lit(float("inf") if overall is None else overall)))
            .withColumn("kept", F.col("perplexity") <= F.col("threshold"))
            .drop("_key", "_id", "_bits", "_size", "_of", "_own"))
