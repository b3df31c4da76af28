"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the corpus by its weight. A source that is asked for 2.4 times
its size gives two whole copies of every document and a sample of 40% of its words. Longer
documents are likelier to be in the sample, and those whose chance reaches 1 are taken whole as well.
The sample takes the others in order of random odds divided by inclusion odds until the words are
reached, so its size is fixed and reruns agree. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyed_analytics.llm.text import WORD
from keyed_analytics.session import work_root

#: Steps into which ranks fall when looking for a source's last sampled document.
RANK_STEPS = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Add ``target`` to one row for each source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn. Targets share the total
    size by weight; what exceeds ``most_copies`` times a source's size goes to the others by
    weight. The sources that reach their limit are those with the smallest limit for their
    weight. Taking them out in that order raises the level at which the rest share, until the
    next source stays below its limit; the highest level is therefore the right one.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ordered = Window.orderBy("_reach", "_place")
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = most_copies * F.col("source_size")
    return (sizes.withColumn("_place", place).withColumn("_weight", weight)
            .withColumn("_reach", limit / F.col("_weight"))
            .withColumn("_level", (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
                        / F.sum("_weight").over(after))
            .withColumn("_shared", F.max("_level").over(whole))
            .withColumn("target", F.least(limit.cast("double"), F.col("_weight") * F.coalesce("_shared", F.lit(0.0))))
            .select("source", "source_size", "target"))


def sampling_plan(classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies and the chance of one more, for the documents of each source and size class.

    ``classes`` has the words (``class_words``) of each ``source`` and ``size_class``. Within a source, chances
    are in proportion to the size class and add up to the words that whole copies leave open. A class
    whose chance would exceed 1 is taken whole, and the smaller ones share the rest. Each number of
    classes taken whole gives a factor for the others; the largest factor is the right one. ``_wanted`` are
    the words left for the sample.
    """
    times = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Rounding must not turn a limit of whole copies into one copy less and a sample of everything.
    whole = F.floor(times + 1e-9)
    larger_first = Window.partitionBy("source").orderBy(F.desc("size_class"))
    before, after = larger_first.rowsBetween(Window.unboundedPreceding, -1), larger_first.rowsBetween(0, Window.unboundedFollowing)
    source = Window.partitionBy("source")
    left = F.col("_open") - F.coalesce(F.sum("class_words").over(before), F.lit(0))
    certain = F.col("_chance") >= 1
    return (classes.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
            .withColumn("_open", F.greatest(times - whole, F.lit(0.0)) * F.col("source_size"))
            .withColumn("_factor", F.try_divide(left, F.sum(F.col("class_words") * F.col("size_class")).over(after)))
            .withColumn("_chance", F.coalesce(F.max("_factor").over(source), F.lit(0.0)) * F.col("size_class"))
            .withColumn("_wanted", F.col("_open") - F.sum(F.when(certain, F.col("class_words")).otherwise(0)).over(source))
            .select("source", "size_class", "source_size", "target", "_wanted", (whole + certain.cast("int")).alias("_whole"),
                    F.when(certain, 0.0).otherwise(F.col("_chance")).alias("_part")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), most_copies: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 7) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row for each row of ``docs``: ``id_col``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words) and ``copies``. Null and empty texts have size 0 and are
    taken as whole copies only. A document's chance in the sample grows with the binary digits of its size. A null source is a source of its own. Rows with equal ids have
    equal ranks; they are taken in order of their size.

    A source of any size is sampled without sorting it: its words are summed by rank step, and
    only the step in which the sample ends is put in order.
    """
    work_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    rows = rows.withColumn("size_class", F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)).checkpoint()
    classes = rows.groupBy("source", "size_class").agg(F.sum("size").alias("class_words")).checkpoint()
    targets = source_targets(classes.groupBy("source").agg(F.sum("class_words").alias("source_size")), weights, most_copies)
    plan = sampling_plan(classes, targets).checkpoint()

    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_id"), 11) + 0.5) / float(1 << 53)
    odds = (drawn / (1 - drawn)) / (F.col("_part") / (1 - F.col("_part")))
    same_class = rows["source"].eqNullSafe(plan["source"]) & (rows["size_class"] == plan["size_class"])
    ranked = (rows.join(plan, same_class).drop(plan["source"], plan["size_class"])
              .withColumn("_rank", F.when(F.col("_part") > 0, odds))
              .withColumn("_step", F.floor(F.col("_rank") / (1 + F.col("_rank")) * RANK_STEPS)))

    steps = (ranked.where("_part > 0").groupBy("source", "_step", "_wanted").agg(F.sum("size").alias("_words"))
             .withColumn("_before", F.sum("_words").over(Window.partitionBy("source").orderBy("_step")) - F.col("_words"))
             .where(F.col("_before") < F.col("_wanted")))
    last = steps.groupBy("source").agg(F.max_by(F.struct("_step", "_before"), "_step").alias("_last"))
    placed = ranked.join(last.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left")
    in_last = F.col("_step") == F.col("_last._step")
    in_order = Window.partitionBy("source").orderBy("_rank", "size", "_id")
    ends = (placed.where(in_last).withColumn("_sum", F.col("_last._before") + F.sum("size").over(in_order) - F.col("size") / 2)
            .where(F.col("_sum") <= F.col("_wanted"))
            .groupBy("source").agg(F.max(F.struct("_rank", "size", "_id")).alias("_end")).withColumnRenamed("source", "_to"))
    sampled = (F.when(F.col("_step") < F.col("_last._step"), 1)
               .when(in_last & (F.struct("_rank", "size", "_id") <= F.col("_end")), 1).otherwise(0))
    return (placed.join(ends, F.col("source").eqNullSafe(F.col("_to")), "left")
            .select(F.col("_id").alias(id_col), "source", "size", "source_size", "target",
                    (F.col("_whole") + sampled).cast("int").alias("copies")))
