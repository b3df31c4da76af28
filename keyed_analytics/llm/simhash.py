"""Near-duplicates by SimHash, searched with a covering code as anchor points.

Two fingerprints that differ in at most two of 64 bits differ in at most one bit of their
lower or upper half. In each half the words of a Hamming code are the anchors: every 31-bit
value lies within one bit of exactly one. If two values differ in one bit, the anchor next to
the first lies within two bits of the second, so each fingerprint goes to all anchors within
two bits (16 in a half, of 67 million) and is compared only with fingerprints at the same anchor.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.llm.components import connected_components
from keyed_analytics.llm.text import prepare_session

#: Largest distance that the anchors cover.
MOST_BITS = 2
#: Fingerprints at one anchor that are compared in one piece; larger groups are compared block by block.
BLOCK = 2000
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles as an unsigned number; 0 without words.

    A-Z count as a-z. A bit is set if it is set in over half of the shingles' hashes, repeats
    included. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(seed)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i:i + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def anchors_near(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 31-bit values: (index of the value, code word) of every Hamming code word within two bits."""
    syndrome = np.zeros(len(values), np.int64)
    for place in range(1, 32):
        syndrome ^= place * ((values >> (place - 1)) & 1)
    bit = np.concatenate([[0], 1 << np.arange(31, dtype=np.int64)])  # by place; place 0 flips nothing
    rows, words = [np.arange(len(values))], [values ^ bit[syndrome]]
    for place in range(1, 32):  # two places whose sum is the syndrome
        other = place ^ syndrome
        two = np.flatnonzero((syndrome > 0) & (place < other))
        rows.append(two)
        words.append(values[two] ^ bit[place] ^ bit[other[two]])
    return np.concatenate(rows), np.concatenate(words)


def _place_at_anchors(batches):
    for batch in batches:
        prints, ids = batch["print"].to_numpy(np.int64), batch["id"].to_numpy(np.int64)
        for half in (0, 1):
            rows, words = anchors_near((prints >> (32 * half)) & 0x7FFFFFFF)
            yield pd.DataFrame({"anchor": (half << 31) + words, "print": prints[rows], "id": ids[rows]})


def _joined_pairs(prints: np.ndarray, ids: np.ndarray, most_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``most_bits``, directly or by steps: one for each fingerprint at most."""
    found, left = [], np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= most_bits
            if near.any():
                found.append((np.full(int(near.sum()), ids[at]), ids[left[near]]))
                reached.extend(left[near])
                left = left[~near]
    return found


def _link_at_anchors(most_bits: int):
    def link(batches):
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = rows[["anchor", "part"]].to_numpy()
            ends = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            last = ends[-1] if len(ends) else 0
            held = rows.iloc[last:]  # the last group may go on in the next batch
            yield compare(rows.iloc[:last], np.append(0, ends))
        if held is not None:
            yield compare(held, np.array([0, len(held)]))

    def compare(rows: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        prints, ids = rows["print"].to_numpy(np.int64).view(np.uint64), rows["id"].to_numpy(np.int64)
        sizes = np.diff(bounds)
        first = bounds[:-1][sizes == 2]
        close = first[np.bitwise_count(prints[first] ^ prints[first + 1]) <= most_bits]
        found = [(ids[close], ids[close + 1])]
        for at in np.flatnonzero(sizes > 2):
            group = slice(bounds[at], bounds[at + 1])
            found += _joined_pairs(prints[group], ids[group], most_bits)
        return pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    return link


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) between the ids of different fingerprints (``print``, ``id``) that connect all near ones.

    Not every near pair gets a link of its own, but every near pair is connected. An anchor with
    more than ``BLOCK`` fingerprints is compared as pairs of blocks, each in a group of its own.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the anchors cover up to {MOST_BITS} differing bits")
    placed = prints.select("print", "id").mapInPandas(_place_at_anchors, "anchor long, print long, id long")
    large = (placed.groupBy("anchor").agg(F.count("*").alias("_n")).where(F.col("_n") > BLOCK)
             .select("anchor", F.ceil(F.col("_n") / BLOCK).cast("int").alias("_blocks")))
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks)
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.least(own, i) * blocks + F.greatest(own, i))
    grouped = (placed.join(large, "anchor", "left").select("anchor", F.explode(pairs).alias("part"), "print", "id")
               .repartition("anchor", "part").sortWithinPartitions("anchor", "part"))
    return grouped.mapInPandas(_link_at_anchors(most_bits), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (a signed long) and ``component_id`` of each row of ``docs``.

    Documents whose fingerprints differ in at most ``most_bits`` bits are linked;
    ``component_id`` is the smallest id that links reach, the document's own included; null if
    none of them has an id. Null and empty texts share the fingerprint 0 and are linked like
    others. Rows with equal or null ids are documents of their own.
    """
    prepare_session(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    rows = docs.select(F.col(id_col).alias("_id"), simhash(F.col(text_col)).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("_id").alias("_first")).checkpoint()
    # Fingerprints are linked, not ids, so that ids can be missing or repeated.
    groups = connected_components(link_fingerprints(prints.select("print", F.col("print").alias("id")), most_bits))
    found = (prints.join(groups, prints["print"] == groups["node"], "left")
             .select("print", "_first", F.coalesce("component", "print").alias("_group")))
    smallest = found.groupBy("_group").agg(F.min("_first").alias("component_id"))
    found = found.join(smallest, "_group").select(F.col("print").alias("_print"), "component_id")
    return (rows.join(found, rows["print"] == found["_print"])
            .select(F.col("_id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"))
