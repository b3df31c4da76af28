"""Token ids in flat binary files, with a minimal perfect hash index for keyed access.

A store is a folder:

- ``ids/``: payload files of little-endian ids (16 bits for vocabularies up to 65,536, else 32),
  one document after another in ascending id order, each closed by the end id. A loader can map
  a file as one array.
- ``entries/``: one row for each document with its payload file (``shard``), place and length.
- ``index/``: the same figures in slots of minimal perfect hashes, about 65,000 documents a row. A key's
  hash names its row and slot, and a stored fingerprint tells whether the key is there at all,
  so a lookup takes constant time and no search.
"""

from __future__ import annotations

import os
import re
import uuid
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from keyed_analytics.llm.text import mixed, prepare_session
from keyed_analytics.session import new_run_dir

#: Documents in one row of the index, on average.
ROW_KEYS = 65_536
#: Words whose ids a task remembers before it starts anew.
CACHED_WORDS = 500_000
#: Bytes read from a payload file at once.
READ_BYTES = 1 << 24
# Letters that are one character in every normal form and have a simple lower case, then marks other than apostrophes.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)$"
#: Stands for a null id inside a store; documents without an id come first.
NO_ID = -2 ** 63
PROBE = "The naïve Straße, a café IS über."


class TokenStore(NamedTuple):
    """Where a store lies, the bytes of an id, and the rows of its index."""

    path: str
    id_bytes: int
    index_rows: int


class WordIds:
    """Turns texts into ids, encoding each distinct word of a batch once.

    Byte-pair encoding costs far more than looking up a word, and few words are new. Words of
    plain letters skip the tokenizer's normaliser and split pattern: they go to its model many at
    once, and share their ids with the same word in capitals or before marks. Other words take
    the full path. Both short cuts are tried on a probe first.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self.tokenizer, self.id_type, self.width = tokenizer, id_type, np.dtype(id_type).itemsize
        self.pieces = Tokenizer(tokenizer.model)
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known = {"": b""}
        self.by_word = all(self.whole(f"{PROBE}{gap}{PROBE}") == self.whole(PROBE) * 2 for gap in " \n")
        self.plain = self.by_word
        self.plain = self.by_word and self.encode(pa.array([PROBE])) == [self.whole(PROBE)]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.id_type).tobytes()

    def merged(self, pieces: pa.Array) -> pa.Array:
        """The ids of pieces that the tokenizer would not split further; null for null."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) >= CACHED_WORDS:
            self.known = {"": b""}
        new = [p for p in distinct if p not in self.known]
        for i in range(0, len(new), 1000):
            some = new[i:i + 1000]
            found = self.pieces.encode(" ".join(some), add_special_tokens=False)
            data = np.array(found.ids, self.id_type).tobytes()
            ends = (np.cumsum(np.bincount(found.word_ids, minlength=len(some))) * self.width).tolist()
            self.known.update(zip(some, (data[a:b] for a, b in zip([0, *ends], ends))))
        return pa.array(list(map(self.known.__getitem__, distinct)), pa.large_binary()).take(coded.indices)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of different words."""
        if not self.plain:
            return pa.array(list(map(self.whole, words.to_pylist())), pa.large_binary())
        parts = pc.extract_regex(words, PLAIN_WORD)
        letters, marks = pc.struct_field(parts, "letters"), pc.struct_field(parts, "marks")
        ids = pc.binary_join_element_wise(self.merged(pc.utf8_lower(letters)), self.merged(marks), pa.scalar(b"", pa.large_binary()))
        other = pc.is_null(ids)
        return pc.replace_with_mask(ids, other, pa.array(list(map(self.whole, words.filter(other).to_pylist())), pa.large_binary()))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each whole text, equal to those of the tokenizer; none for a null text."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            return list(map(self.whole, texts.to_pylist()))
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        if not len(coded):
            return [b""] * len(texts)
        ids = self.encode_words(coded.dictionary).take(coded.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1]
        ends = places[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def _key_hash(ids: np.ndarray, copies: np.ndarray, seed: int) -> np.ndarray:
    odd = np.uint64((seed * 2 + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return mixed(mixed(ids.astype(np.int64).view(np.uint64) ^ odd) + copies.astype(np.uint64) * odd)


class PerfectHash(NamedTuple):
    """Bit tables, one after another: a key owns the first bit that no other key of its table wanted."""

    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, copies: np.ndarray) -> PerfectHash:
        """For different (id, copy) pairs."""
        sizes, tables, left = [], [], np.arange(len(ids))
        while len(left):
            size = 2 * len(left)
            place = (_key_hash(ids[left], copies[left], len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            tables.append(alone)
            left = left[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(tables) if tables else np.empty(0, bool))

    def slots(self, ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """The slot of each key, from 0 without gaps; -1 or any slot for keys that weren't in ``build``."""
        rank, found, base = np.cumsum(self.bits) - 1, np.full(len(ids), -1), 0
        left = np.arange(len(ids))
        for level, size in enumerate(self.sizes):
            place = base + (_key_hash(ids[left], copies[left], level) % np.uint64(size)).astype(np.int64)
            owned = self.bits[place]
            found[left[owned]] = rank[place[owned]]
            left, base = left[~owned], base + size
        return found


FIGURES = {"shard": np.int32, "at": np.int64, "n_tokens": np.int64, "start": np.int64}
INDEX = "part int, sizes binary, bits binary, prints binary, " + ", ".join(f"{c} binary" for c in FIGURES)


def _fingerprints(ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return (_key_hash(ids, copies, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _index_row(rows: pd.DataFrame) -> pd.DataFrame:
    ids, copies = rows["id"].to_numpy(), rows["copy"].to_numpy()
    table = PerfectHash.build(ids, copies)
    order = np.argsort(table.slots(ids, copies))
    return pd.DataFrame([{"part": rows["part"].iloc[0], "sizes": table.sizes.tobytes(),
                          "bits": np.packbits(table.bits).tobytes(), "prints": _fingerprints(ids, copies)[order].tobytes(),
                          **{c: rows[c].to_numpy(kind)[order].tobytes() for c, kind in FIGURES.items()}}])


def _look_up(keys: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    if keys.empty or index.empty:
        return pd.DataFrame({"id": [], "copy": [], **{c: [] for c in FIGURES}})
    row = index.iloc[0]
    sizes = np.frombuffer(row["sizes"], np.int64)
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
    ids, copies = keys["id"].to_numpy(), keys["copy"].to_numpy()
    slots = PerfectHash(sizes, bits).slots(ids, copies)
    there = (slots >= 0) & (np.frombuffer(row["prints"], np.uint32)[slots] == _fingerprints(ids, copies))
    return pd.DataFrame({"id": ids[there], "copy": copies[there],
                         **{c: np.frombuffer(row[c], kind)[slots[there]] for c, kind in FIGURES.items()}})


def _part(rows: int):
    return F.pmod(F.xxhash64("id", "copy"), F.lit(rows)).cast("int")


def _stored_id(id_col: str):
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id")


def write_tokens(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1, path: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> TokenStore:
    """Encode every whole text and write a store to ``path`` (by default a new folder of the work folder).

    ``tokenizer_path`` is read on the driver; by default it is ``word_bpe_49k.json`` in the folder
    that the environment variable TOKENIZER_DIR names. Null and empty texts have only the end
    id. Rows with equal ids, or without one, are kept as copies 0, 1, ... in order of their text.

    Tasks write payload files under names of their own, and only files of tasks that end well
    are named in ``entries``. A task that is lost and repeated leaves at most a file that nothing refers to.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    path = path or new_run_dir(spark, "tokens")
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    id_type = "<u2" if Tokenizer.from_str(spec).get_vocab_size() <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(spec)  # the vocabulary, at most a few MB
    store_fs, folder = open_folder(path)
    store_fs.create_dir(f"{folder}/ids", recursive=True)

    entry = pa.schema([("id", pa.int64()), ("copy", pa.int32()), ("shard", pa.int32()), ("file", pa.string()),
                       ("at", pa.int64()), ("n_tokens", pa.int64())])

    def encode(batches):
        words = WordIds(Tokenizer.from_str(shared.value), id_type)
        end, width = np.array([end_id], id_type).tobytes(), words.width
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.bin"
        files, root = open_folder(path)
        at, last, copy = 0, None, 0
        out = None
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column("id").to_pylist(), words.encode(batch.column("text"))):
                copy, last = (copy + 1 if key == last else 0), key
                out = out or files.open_output_stream(f"{root}/ids/{name}")
                data = ids + end
                out.write(data)
                rows.append((key, copy, shard, name, at, len(data) // width))
                at += len(data) // width
            yield pa.RecordBatch.from_pylist([dict(zip(entry.names, row)) for row in rows], entry)
        if out:
            out.close()

    (docs.select(_stored_id(id_col), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, "id long, copy int, shard int, file string, at long, n_tokens long")
     .write.parquet(f"{path}/entries"))

    entries = spark.read.parquet(f"{path}/entries")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (entries.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))  # one row for each payload file
              .select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    index_rows = max(1, -(-entries.count() // ROW_KEYS))
    (entries.join(F.broadcast(shards), "shard")
     .select(_part(index_rows).alias("part"), "id", "copy", "shard", "at", "n_tokens", (F.col("_before") + F.col("at")).alias("start"))
     .groupBy("part").applyInPandas(_index_row, INDEX).write.parquet(f"{path}/index"))
    return TokenStore(path, np.dtype(id_type).itemsize, index_rows)


def read_tokens(spark: SparkSession, store: TokenStore, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The stored documents that ``keys`` names: ``id_col``, ``copy``, ``shard``, ``start``, ``n_tokens`` and ``ids``.

    A key that ``keys`` has several times, null included, returns copies 0, 1, ... of the document. ``start`` counts
    the ids of all documents before it, ``ids`` are little-endian unsigned 32-bit integers. Keys
    that aren't stored return nothing.
    """
    wanted = (keys.groupBy(_stored_id(id_col)).agg(F.count("*").cast("int").alias("_n"))
              .select("id", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("copy"))
              .withColumn("part", _part(store.index_rows)))
    index = spark.read.parquet(f"{store.path}/index")
    places = (wanted.groupBy("part").cogroup(index.groupBy("part"))
              .applyInPandas(lambda k, i: _look_up(k, i), "id long, copy int, shard int, at long, n_tokens long, start long"))
    files = spark.read.parquet(f"{store.path}/entries").select("shard", "file").distinct()  # one row for each file

    def read(batches):
        store_fs, root = open_folder(store.path)
        name, source, held, first = None, None, b"", 0
        width = store.id_bytes
        for batch in batches:
            ids = []
            for file, at, n in zip(batch["file"], batch["at"] * width, batch["n_tokens"] * width):
                if file != name:
                    if source:
                        source.close()
                    name, source, held, first = file, store_fs.open_input_file(f"{root}/ids/{file}"), b"", 0
                if not first <= at <= at + n <= first + len(held):
                    held, first = source.read_at(max(n, READ_BYTES), at), at
                ids.append(np.frombuffer(held, f"<u{width}", n // width, at - first).astype("<u4").tobytes())
            yield batch.drop(columns=["file", "at"]).assign(ids=ids)
        if source:
            source.close()

    return (places.join(F.broadcast(files), "shard").repartitionByRange("shard", "at").sortWithinPartitions("shard", "at")
            .select("id", "copy", "shard", "start", "n_tokens", "file", "at")
            .mapInPandas(read, f"id long, copy int, shard int, start long, n_tokens long, ids binary")
            .withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_col))
