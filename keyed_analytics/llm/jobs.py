"""The corpus operators applied to a folder of tables: ``documents``, ``labels``, ``benchmark`` and
``embeddings``.

Each job takes (spark, folder), covers its whole tables, and returns a compact report of the
operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyed_analytics.llm.credentials import find_secrets, spans_text
from keyed_analytics.llm.decontamination import find_leaks
from keyed_analytics.llm.hash_tree import even_tree, shard_documents
from keyed_analytics.llm.infilling import fill_in_middle, restored_text
from keyed_analytics.llm.language import fit_languages, identify_languages
from keyed_analytics.llm.line_cleaning import clean_by_line
from keyed_analytics.llm.mixing import mix_sources
from keyed_analytics.llm.perplexity import judge_quality
from keyed_analytics.llm.simhash import near_duplicate_groups
from keyed_analytics.llm.substring import remove_repeats
from keyed_analytics.llm.token_store import read_tokens, write_tokens
from keyed_analytics.llm.toxicity import fit_toxicity, score_toxicity
from keyed_analytics.llm.whitening import whiten
from keyed_analytics.plans.inputs import load


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the pattern kinds, a digest of their spans, and all spans."""
    found = find_secrets(load(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans_text(by_pattern), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))


def line_cleaning_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether enough of it is left after cleaning it line by line."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return clean_by_line(docs, clean_col=None).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "text_kept")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from the written files."""
    docs = load(spark, folder, "documents")
    return read_tokens(spark, write_tokens(docs), docs.select("doc_id")).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among eight, its slot there, and its shard when a region with a ninth joins."""
    tree = even_tree(8)
    placed = shard_documents(load(spark, folder, "documents"), tree, {**tree, ("region2", "rack4", 8): 1.0})
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of the text labelled good, and whether it is usual for its language."""
    docs = load(spark, folder, "documents").select("doc_id", "lang", "text")
    return judge_quality(docs, load(spark, folder, "labels").where("quality = 1")).select("doc_id", "lang", "perplexity", "threshold", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes from each document."""
    return mix_sources(load(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark question, also with other numbers, names or units."""
    return find_leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document, and the smallest id among those linked to it."""
    groups = near_duplicate_groups(load(spark, folder, "documents"), shingle=3, most_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because they lie in 20 words that also start earlier."""
    return remove_repeats(load(spark, folder, "documents"), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels is held out for testing."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_toxicity(docs, load(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut for fill-in-the-middle training, with digests of its new text and of the text restored from it."""
    infill = F.col("infill")
    return fill_in_middle(load(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", infill["n_units"].alias("n"), infill["form"].alias("form"), infill["prefix_chars"].alias("prefix_chars"),
        infill["middle_chars"].alias("middle_chars"), F.sha2(infill["text"], 256).alias("output_sha256"),
        F.sha2(restored_text(infill["text"], infill["form"]), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on its four directions of largest variance, scaled to variance 1, one row for each direction."""
    found = whiten(load(spark, folder, "embeddings"), count=4)
    return found.select("vec_id", "n", "deviation", "identity_error", F.explode("whitened").alias("c")).select(
        "vec_id", "c.component", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("c.value").alias("whitened"), "c.explained", "identity_error")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from training for testing."""
    docs = load(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                                                  "language.score", "language.ambiguous")
