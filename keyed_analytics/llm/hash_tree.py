"""Assigning documents to shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a number from the document's key and the child's name, and
the child with the best draw for its weight wins. A child's draws don't depend on its
siblings, so a new or heavier child only takes documents and a lighter one only gives them;
nothing moves between subtrees whose weights stay. Assignment needs no table and no shuffle.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyed_analytics.session import work_root


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> dict[tuple[str, str, int], float]:
    """A tree of ``shards`` shards of weight 1, filled rack by rack: the weight of each (region, rack, shard)."""
    racks = [i // shards_per_rack for i in range(shards)]
    return {(f"region{r // racks_per_region}", f"rack{r}", i): 1.0 for i, r in enumerate(racks)}


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential variable of rate ``weight``; the smallest of several wins in proportion to its weight."""
    drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
    return -F.log(drawn) / weight


def tree_shard(key: Column, tree: dict[tuple[str, str, int], float]) -> Column:
    """The shard of ``key``: the winner of the regions' draws, then of its racks', then of its shards'."""
    def pick(leaves: dict[tuple, float], path: str) -> Column:
        children = defaultdict(dict)
        for (name, *rest), weight in leaves.items():
            if weight > 0:
                children[name][tuple(rest)] = weight
        found = [(f"{path}/{name}", own, name) for name, own in children.items()]
        below = [F.lit(name) if () in own else pick(own, at) for at, own, name in found]
        if len(found) == 1:
            return below[0]
        draws = [_draw(key, at, sum(own.values())) for at, own, _ in found]
        first = F.least(*draws)
        chosen = F.when(draws[0] == first, below[0])
        for draw, shard in zip(draws[1:], below[1:]):
            chosen = chosen.when(draw == first, shard)
        return chosen
    if not any(w > 0 for w in tree.values()):
        raise ValueError("the tree needs a shard with a positive weight")
    return pick(tree, "")


def number_in_shards(rows: DataFrame, shard_col: str, order_cols: list[str], out_col: str = "slot") -> DataFrame:
    """Add ``out_col`` = 0, 1, ... within each shard.

    A shard may hold most rows, so they are sorted across tasks by shard and ``order_cols``;
    each task numbers its own rows, and a small table tells it how many of the same shard lie
    in earlier tasks. The sorted rows are checkpointed, so retried tasks can't change them.
    """
    work_root(rows.sparkSession)
    cut = (rows.repartitionByRange(shard_col, *order_cols).sortWithinPartitions(shard_col, *order_cols)
           .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    task = F.shiftright("_row", 33)
    runs = (cut.groupBy(shard_col, task.alias("_task"))
            .agg(F.min("_row").alias("_first"), F.count("*").alias("_n")))
    earlier = Window.partitionBy(shard_col).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(F.col(shard_col).alias("_shard"), "_task",
                         (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row for each shard and task.
    return (cut.join(F.broadcast(starts), cut[shard_col].eqNullSafe(starts["_shard"]) & (task == starts["_task"]))
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias(out_col)))


def shard_documents(docs: DataFrame, tree: dict[tuple[str, str, int], float],
                    grown: dict[tuple[str, str, int], float] | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The place of each document: ``id_col``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the UTF-8 length plus 1; a null text counts as empty. ``slot`` numbers a shard's
    documents from 0 by id. ``grown_shard`` is the shard under the tree ``grown``, or null. Rows
    with equal ids share a shard and take slots of their own.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("_id"), (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    key = F.col("_id")
    placed = rows.withColumn("shard", tree_shard(key, tree).cast("int")).withColumn(
        "grown_shard", (tree_shard(key, grown) if grown else F.lit(None)).cast("int"))
    return number_in_shards(placed, "shard", ["_id", "text_crc32"]).withColumnRenamed("_id", id_col)
