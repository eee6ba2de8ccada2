"""Predefined queries using the corpus operators. Each takes a SparkSession and a table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.decontamination import flag_contamination
from cabstand.llm.frames import repartition_single_file
from cabstand.llm.near_dedup import cluster_near_duplicates
from cabstand.llm.packing import chunk_documents, pack_pieces
from cabstand.llm.quality import fit_quality_model, score_quality
from cabstand.llm.repetition import flag_repetition
from cabstand.llm.segmentation import count_words
from cabstand.llm.sentence_dedup import remove_repeated_sentences
from cabstand.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from cabstand.sources.tables import load_table

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the removed spans."""
    deduped_df = remove_repeated_sentences(_load_documents(spark, folder))
    has_repeats = (F.col("removed_chars") > 0).alias("has_repeats")
    return deduped_df.select(
        "doc_id", has_repeats, "removed_chars", "removed_spans", "text"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each URL as allowed or blocked, segmenting hostnames with the pages' vocabulary."""
    pages_df = load_table(spark, folder, "pages")
    classified_df = classify_urls(
        pages_df.select("page_id", "url"), count_words(pages_df), URL_RULES
    )
    return classified_df.drop("url")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    chunks_df = chunk_documents(_load_documents(spark, folder))
    return pack_pieces(chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matching items."""
    benchmark_df = load_table(spark, folder, "benchmark")
    return flag_contamination(_load_documents(spark, folder), benchmark_df).drop("text")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    repeat_cols = ("repeat_chars", "n_maximal_repeats", "longest_repeat")
    flagged_df = flag_repetition(_load_documents(spark, folder))
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept", *repeat_cols)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_load_documents(spark, folder)).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. A third are ``held_out``: their labels are not used to train."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _load_documents(spark, folder)
    model = fit_quality_model(
        docs, load_table(spark, folder, "labels").filter(~held_out)
    )
    scored_df = score_quality(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_single_file(
        load_table(spark, folder, "documents").select("doc_id", "text")
    )
