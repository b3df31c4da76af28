"""Removing passages that repeat across or within documents, by hashed windows.

Every window of words is looked up among the windows before it. Windows travel in blocks: each
run of windows that share an anchor, the eight-word sequence with the smallest hash in the
window. Equal windows have equal anchors, so a document needs comparing only with blocks of the
same anchor. A block that a task meets again is a repeat already and isn't compared, so a
passage in a third of all documents reaches its anchor once from each task. Neighbouring windows
that occur earlier join into one run, whose windows may have different sources. Only hashes are
compared, of the anchor and of the window. The words of all runs are cut out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyed_analytics.llm.joins import sized
from keyed_analytics.llm.text import mixed, prepare_session, window_hashes, word_hashes

ANCHOR = 8
#: Bytes of a window's hash that a block carries; equal anchors add another eight.
MARK = 6
#: Windows after which a task passes on its blocks.
FLUSH = 1 << 20
#: Marks a block of which some windows are repeats; other values are the windows of a block that is one.
PARTLY = -1


def window_keys(grams: np.ndarray, window: int) -> np.ndarray:
    """A hash of each window, from those of the eight-word sequences that cover it."""
    n = len(grams) - (window - ANCHOR)
    total = np.zeros(n, np.uint64)
    for start in [*range(0, window - ANCHOR, ANCHOR), window - ANCHOR]:
        total = total * np.uint64(0x9E3779B97F4A7C15) + grams[start:start + n]
    return total ^ (total >> np.uint64(29))


def reference_blocks(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor hash and first window of each block, and the hash of every window."""
    grams = window_hashes(word_hashes(words), ANCHOR)
    smallest = grams[:len(grams) - (window - ANCHOR)]
    for later in range(1, window - ANCHOR + 1):
        smallest = np.minimum(smallest, grams[later:later + len(smallest)])
    first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    return smallest[first], first, window_keys(grams, window)


def _index_blocks(window: int):
    def index(batches):
        for batch in batches:
            docs, anchors, starts, sizes, windows, held = [], [], [], [], [], 0
            texts = batch.column("_text").cast(pa.binary())
            ids = np.column_stack([batch.column("_id").to_numpy(), batch.column("_tie").to_numpy()])
            for row in np.lexsort((ids[:, 1], ids[:, 0])):
                doc, text = ids[row], texts[int(row)]
                words = (text.as_py() or b"").split()
                if len(words) < window:
                    continue
                anchor, first, keys = reference_blocks(words, window)
                docs.append(np.tile(doc, (len(first), 1)))
                anchors.append(anchor)
                starts.append(first)
                sizes.append(np.diff(np.append(first, len(keys))))
                windows.append(keys)
                held += len(keys)
                if held >= FLUSH:
                    yield pack(docs, anchors, starts, sizes, windows)
                    docs, anchors, starts, sizes, windows, held = [], [], [], [], [], 0
            if docs:
                yield pack(docs, anchors, starts, sizes, windows)

    def pack(docs, anchors, starts, sizes, windows):
        doc, anchor, start, size, key = map(np.concatenate, (docs, anchors, starts, sizes, windows))
        head = np.cumsum(size) - size
        at = np.repeat(start - head, size) + np.arange(len(key))
        # Blocks of one document lie together, in order of documents.
        of = np.repeat(np.cumsum(np.append(False, (doc[1:] != doc[:-1]).any(axis=1))), size)
        doc, tie = np.ascontiguousarray(doc.T)
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        repeated = np.add.reduceat((of[first[which]] != of) | (at[first[which]] != at), head, dtype=np.int64)
        known = repeated == size
        # Known repeats need no comparing: they travel without windows, under keys that spread them.
        spread = mixed(key[head] + mixed(doc.view(np.uint64)) + start.astype(np.uint64))
        ends = np.append(0, np.cumsum(np.where(known, 0, size)) * MARK).astype(np.int32)
        marks = key[np.repeat(~known, size)].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :MARK]
        data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(marks.tobytes())])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.where(known, spread, anchor).view(np.int64)), pa.array(doc), pa.array(tie), pa.array(start.astype(np.int32)),
             pa.array(np.where(known, size, np.where(repeated > 0, PARTLY, 0)).astype(np.int32)), data],
            names=["anchor", "doc", "tie", "start", "known", "marks"])

    return index


def _find_factors(batches):
    """Windows that occur earlier, from blocks sorted by anchor, document and place, as runs (``doc``, ``tie``, ``start``, ``n``).

    Blocks that are known to repeat an earlier one pass as they are. Of the last anchor in a batch
    the different windows seen so far are kept, with their first place.
    """
    kept_anchor, kept = None, np.empty((0, 4), np.int64)  # window, document, its tie and start
    for batch in batches:
        anchor, doc, tie = (batch.column(name).to_numpy() for name in ("anchor", "doc", "tie"))
        start, marks = batch.column("start").to_numpy().astype(np.int64), batch.column("marks")
        known = batch.column("known").to_numpy()
        there = known > 0
        if there.any():
            yield pa.RecordBatch.from_arrays([pa.array(doc[there]), pa.array(tie[there]), pa.array(start[there].astype(np.int32)),
                                              pa.array(known[there])], names=["doc", "tie", "start", "n"])
            anchor, doc, tie, start, marks = anchor[~there], doc[~there], tie[~there], start[~there], marks.filter(pa.array(~there))
            known = known[~there]
        if not len(anchor):
            continue
        same = anchor[1:] == anchor[:-1]
        shared = np.append(same, False) | np.append(False, same) | (anchor == anchor[-1]) | (known == PARTLY)
        if kept_anchor is not None:
            shared |= anchor == kept_anchor
        rows = np.flatnonzero(shared)
        picked = marks.take(pa.array(rows))
        bounds = np.frombuffer(picked.buffers()[1], np.int32)[picked.offset:picked.offset + len(rows) + 1]
        data = np.frombuffer(picked.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].reshape(-1, MARK)
        wide = np.zeros((len(data), 8), np.uint8)
        wide[:, :MARK] = data
        sizes = np.diff(bounds) // MARK
        row = np.repeat(rows, sizes)
        at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        key = (wide.view("<u8")[:, 0] * np.uint64(0x9E3779B97F4A7C15)
               ^ anchor[row].view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)
        all_keys = np.concatenate([kept[:, 0], key])
        places = np.column_stack([doc[row], tie[row], at])
        all_places = np.concatenate([kept[:, 1:], places])
        _, first, which = np.unique(all_keys, return_index=True, return_inverse=True)
        earlier = (all_places[first[which[len(kept):]]] != places).any(axis=1)
        if anchor[-1] != kept_anchor:
            first = first[first >= len(kept)]
            first = first[anchor[row[first - len(kept)]] == anchor[-1]]
        kept_anchor, kept = anchor[-1], np.column_stack([all_keys[first], all_places[first]])
        hits = np.flatnonzero(earlier)
        if len(hits):
            begins = np.append(True, (np.diff(hits) != 1) | (np.diff(row[hits]) != 0))
            lengths = np.diff(np.append(np.flatnonzero(begins), len(hits)))
            heads = hits[begins]
            yield pa.RecordBatch.from_arrays([pa.array(doc[row[heads]]), pa.array(tie[row[heads]]), pa.array(at[heads].astype(np.int32)),
                                              pa.array(lengths.astype(np.int32))], names=["doc", "tie", "start", "n"])


def told_apart(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id``, ``_tie`` and ``_text`` of each row: ids in order, null last, and a hash of the text where several rows have one id."""
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(2 ** 63 - 1)).alias("_id"), F.col(id_col).alias("_given"),
                       F.col(text_col).alias("_text"))
    shared = rows.groupBy("_id").count().where("count > 1").select("_id", F.lit(True).alias("_shared")).checkpoint()
    tie = F.when(F.col("_shared"), F.xxhash64("_text")).otherwise(F.lit(0).cast("long"))
    return rows.join(sized(shared), "_id", "left").select("_id", tie.alias("_tie"), "_given", "_text")


def repeated_windows(rows: DataFrame, window: int = 20) -> DataFrame:
    """Runs of ``n`` windows from word ``start`` of a document (``doc``, ``tie``) whose words also start earlier.

    ``rows`` are those of ``told_apart``. Earlier is a document before it in their order, or an
    earlier word of the same document.
    """
    if window < ANCHOR:
        raise ValueError(f"a window has at least {ANCHOR} words")
    blocks = (rows.select("_id", "_tie", "_text")
              .mapInArrow(_index_blocks(window), "anchor long, doc long, tie long, start int, known int, marks binary"))
    return (blocks.repartition("anchor").sortWithinPartitions("anchor", "doc", "tie", "start")
            .mapInArrow(_find_factors, "doc long, tie long, start int, n int"))


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` of each row of ``docs``.

    Every word in a window of ``window`` words that also starts earlier is removed; the rest is
    joined by single spaces. The first occurrence stays. Null and empty texts have no words.
    Documents are ordered by id, null last, and different texts under one id by a hash. Rows that
    are equal in id and text are one document: none is a copy of the other.
    """
    prepare_session(docs.sparkSession)
    rows = told_apart(docs, id_col, text_col)
    factors = (repeated_windows(rows, window).groupBy("doc", "tie")
               .agg(F.collect_list("start").alias("_starts"), F.collect_list("n").alias("_counts")))

    @F.pandas_udf("struct<n_words:long,n_removed:long,kept_text:string>")
    def cut(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        found = []
        for text, first, n in zip(texts, starts, counts):
            words = (text or "").encode("utf-8").split()
            total = len(words)
            if first is not None:
                change = np.zeros(total + 1, np.int64)
                np.add.at(change, np.asarray(first), 1)
                np.add.at(change, np.minimum(np.asarray(first) + np.asarray(n) + window - 1, total), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            found.append((total, total - len(words), b" ".join(words).decode("utf-8")))
        return pd.DataFrame(found, columns=["n_words", "n_removed", "kept_text"])

    return (rows.join(factors, (F.col("_id") == F.col("doc")) & (F.col("_tie") == F.col("tie")), "left")
            .select(F.col("_given").alias(id_col), cut("_text", "_starts", "_counts").alias("_cut"))
            .select(id_col, "_cut.*"))
