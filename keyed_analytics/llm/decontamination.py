"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts are compared in two forms: their lower-case words, and templates of them, in which
numbers, names and units are typed placeholders. Windows of either form are hashed and joined.
The plain words find copies however many numbers and names they have, and however names are
written. A match of templates counts only if the document fills the placeholders consistently:
each value of the question stands for one value in the document and the other way round.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyed_analytics.llm.joins import sized
from keyed_analytics.session import work_root

# Placeholders start with a character that is taken out of the texts first.
SLOT = "\x01"
NAME = r"(?<=[\p{L}\p{N},;:]\x20)\p{Lu}\p{Ll}+"
NUMBER = r"\p{N}[\p{L}\p{N}]*"
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound "
         "pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days "
         "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees watt watts volt "
         "volts meter meters metre metres kilometer kilometers kilometre kilometres").split()
UNIT = rf"({SLOT}number\x20)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{M}}\p{{N}}])"
#: Words between the places where documents are searched.
STRIDE = 4
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}\x01]+"


def raw_words(text: Column) -> Column:
    """The text's words in lower case; punctuation separates words."""
    return F.array_remove(F.split(F.lower(F.replace(text, F.lit(SLOT))), BETWEEN_WORDS), "")


def template_words(text: Column) -> Column:
    """The same words, with names, numbers and the units after numbers replaced by typed placeholders."""
    named = F.lower(F.regexp_replace(F.replace(text, F.lit(SLOT)), NAME, SLOT + "name"))
    template = F.regexp_replace(F.regexp_replace(named, NUMBER, SLOT + "number"), UNIT, f"$1{SLOT}unit")
    return F.array_remove(F.split(template, BETWEEN_WORDS), "")


def in_both_forms(rows: DataFrame) -> DataFrame:
    """Texts (``_text``) as words, ``_raw`` and ``_template``, without texts that have none."""
    return (rows.select(*[c for c in rows.columns if c != "_text"], raw_words(F.col("_text")).alias("_raw"), template_words(F.col("_text")).alias("_template"))
            .where(F.size("_raw") > 0))


def _each(window: int, make: Callable[[Column], Column], stride: int = 1) -> Column:
    """``make`` of every ``stride``-th first word of a window; a shorter text is one window."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size("_raw") - window + 1, F.lit(1)), F.lit(stride)), make)


def _hash(words: str, start: Column, window: int) -> Column:
    return F.xxhash64(F.slice(words, start, window))


def window_hashes(window: int, stride: int = 1) -> Column:
    """The hashes of every ``stride``-th window in both forms."""
    return F.concat(_each(window, lambda i: _hash("_raw", i, window), stride),
                    _each(window, lambda i: _hash("_template", i, window), stride))


def slotted_windows(rows: DataFrame, window: int, lengths: Iterable[int] = ()) -> DataFrame:
    """Every window of texts (``key``, ``_text``) in each form, also windows of other ``lengths``.

    Columns: ``key``, ``at``, ``window`` (a hash), ``part`` (the hash of its plain words),
    ``general`` and ``slots``. ``slots`` has the raw word under each placeholder of a template and
    null under other words; it is null for plain words. A template needs placeholders, and
    ``window`` / 2 other words. ``general`` is false for plain words that have placeholders as a template.
    """
    def windows(length: int) -> Column:
        slots = lambda i: F.zip_with(F.slice("_template", i, length), F.slice("_raw", i, length),
                                     lambda t, r: F.when(t.startswith(SLOT), r))
        return _each(length, lambda i: F.struct(i.alias("at"), _hash("_raw", i, length).alias("part"),
                                                _hash("_template", i, length).alias("_hash"), slots(i).alias("_slots")))

    each = in_both_forms(rows).select("key", F.explode(F.concat(*map(windows, [window, *lengths]))).alias("_w")).select("key", "_w.*")
    filled = F.size(F.filter("_slots", lambda s: s.isNotNull()))
    plain = F.struct(F.col("part").alias("window"), (filled == 0).alias("general"), F.lit(None).cast("array<string>").alias("slots"))
    template = F.struct(F.col("_hash").alias("window"), F.lit(True).alias("general"), F.col("_slots").alias("slots"))
    usable = (filled > 0) & (F.size("_slots") - filled >= window / 2)
    return (each.select("key", "at", "part", F.explode(F.when(usable, F.array(plain, template)).otherwise(F.array(plain))).alias("_f"))
            .select("key", "at", "part", "_f.*"))


def consistent_alignments(matches: DataFrame) -> DataFrame:
    """The alignments (``doc``, ``item``, ``shift``) that fill placeholders one-to-one, and if any value differs."""
    pairs = (matches.where("slots IS NOT NULL")
             .select("doc", "item", "shift", F.explode(F.arrays_zip("slots", "values")).alias("_p"))
             .where("_p.slots IS NOT NULL"))
    return (pairs.groupBy("doc", "item", "shift")
            .agg(F.countDistinct("_p.slots").alias("_asked"), F.countDistinct("_p.values").alias("_given"),
                 F.countDistinct("_p").alias("_pairs"), F.max(F.expr("_p.slots <> _p.values")).alias("reworded"))
            .where("_asked = _pairs AND _given = _pairs").select("doc", "item", "shift", "reworded"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.5, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Columns: ``id_col``, ``item_col``, ``matched`` (different windows of the item found in the
    document), ``share`` and ``reworded`` (some placeholder has another value). An item is
    contained if at least ``least_share`` of its windows match, as plain words or as templates
    whose values are consistent. Windows of mostly placeholders have no template, so the share
    is also taken among the others alone, and the larger one counts. An item shorter than
    ``window`` words is one window. Null texts, and texts without words, match nothing. Rows
    that are equal in id and text are reported once; items with equal ids are one item.

    Documents are searched for parts of windows first, at every fourth word. A part is so much shorter
    than a window that each window has one that starts at such a word, so no matching window is
    missed, wherever it is and whatever other items there are. Documents with a hit are then compared
    at every word. Different texts under one id, or without one, are told apart.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    items = benchmark.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("_text"))
    asked = slotted_windows(items, window).withColumnRenamed("key", "item").checkpoint()
    totals = asked.groupBy("item").agg(F.countDistinct("part").alias("_parts"),
                                       F.countDistinct(F.when(F.col("general"), F.col("window"))).alias("_general"))
    size = F.size("_raw")
    short = sorted(r[0] for r in in_both_forms(items).where(size < window).select(size).distinct().collect())
    part = max(1, window - STRIDE + 1)
    known = in_both_forms(items).select(F.explode(F.concat(window_hashes(part), *map(window_hashes, short))).alias("window")).distinct().checkpoint()
    searched = F.concat(window_hashes(part, window - part + 1), *map(window_hashes, short))
    hits = (in_both_forms(texts).select("key", "_id", F.explode(searched).alias("window"))
            .join(sized(known), "window", "left_semi").select("key", "_id").distinct().checkpoint())
    matches = (slotted_windows(texts.join(sized(hits.select("key")), "key", "left_semi"), window, short)
               .select(F.col("key").alias("doc"), "at", "window", F.col("slots").alias("values"))
               .join(sized(asked.withColumnRenamed("at", "_item_at")), "window")
               .select("doc", "item", "window", "part", "general", "slots", "values", (F.col("at") - F.col("_item_at")).alias("shift"))
               .checkpoint())
    counted = (matches.join(consistent_alignments(matches), ["doc", "item", "shift"], "left")
               .where("slots IS NULL OR reworded IS NOT NULL"))
    share = F.greatest(F.col("matched") / F.col("_parts"), F.expr("_matched_general / nullif(_general, 0)"))
    return (counted.groupBy("doc", "item").agg(F.countDistinct("part").alias("matched"),
                                               F.countDistinct(F.when(F.col("general"), F.col("window"))).alias("_matched_general"),
                                               F.coalesce(F.max("reworded"), F.lit(False)).alias("reworded"))
            .join(totals, "item").where(share >= least_share).join(sized(hits.withColumnRenamed("key", "doc")), "doc")
            .select(F.col("_id").alias(id_col), F.col("item").alias(item_col), "matched", share.alias("share"), "reworded"))
