"""From raw documents to token files: quality, near-duplicates, benchmark leaks, mixing, tokens.

Each stage takes (spark, docs, folder) and works on what the stage before it kept; ``folder``
holds the tables ``labels`` and ``benchmark``. All but the last return documents. ``run`` writes
every stage's result before the next one starts, so a lost stage is the most that is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_analytics.llm.decontamination import find_leaks
from keyed_analytics.llm.joins import sized
from keyed_analytics.llm.mixing import mix_sources, word_count
from keyed_analytics.llm.perplexity import judge_quality
from keyed_analytics.llm.simhash import near_duplicate_groups
from keyed_analytics.llm.token_store import read_tokens, write_tokens
from keyed_analytics.plans.inputs import load
from keyed_analytics.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity is unusual for good text of their language. Rows are judged by themselves, whatever their ids."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    labelled = load(spark, folder, "labels").where("quality = 1").select("doc_id").distinct().checkpoint()
    trusted = keyed.select("doc_id", "_row").join(sized(labelled), "doc_id", "left_semi")
    judged = judge_quality(keyed.select("_row", "lang", "text"), trusted, id_col="_row")
    rejected = judged.where(~F.col("kept")).select("_row").distinct().checkpoint()
    return keyed.join(sized(rejected), "_row", "left_anti").select(*docs.columns)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row (``_row``), as ids can be null or repeated. Written first, so that the keys stay."""
    path = new_run_dir(spark, "keyed-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or a null id if there is no other."""
    keyed = with_row_keys(spark, docs)
    groups = near_duplicate_groups(keyed, shingle=3, most_bits=2, id_col="_row")
    first = (keyed.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("_last"), "doc_id", "_row")).alias("_first")))
    return keyed.join(first.select("_first._row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    keyed = with_row_keys(spark, docs)
    leaks = find_leaks(keyed, load(spark, folder, "benchmark"), id_col="_row").select("_row").distinct().checkpoint()
    return keyed.join(sized(leaks), "_row", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample documents so that the sources reach their target weights.

    Rows that are equal in id, source and size have equal copies, so these columns join the
    copies to the documents, null ids and sources included.
    """
    copies = (mix_sources(docs).where("copies > 0").groupBy("doc_id", "source", "size").agg(F.max("copies").alias("_copies"))
              .select(F.struct("doc_id", "source", "size").alias("_of"), "_copies"))
    of = F.struct("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (docs.withColumn("_key", of).join(copies, F.col("_key").eqNullSafe(F.col("_of")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token files; returns the place, length and checksum of each document read back from them."""
    return read_tokens(spark, write_tokens(docs), docs.select("doc_id")).select(
        "doc_id", "copy", "shard", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; returns the last stage's result."""
    work = new_run_dir(spark, "corpus")
    docs = load(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
