"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Its result
is written to Parquet and read back, so no stage is computed twice and an executor failure only
recomputes part of one stage. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.decontamination import drop_contaminated
from cabstand.llm.frames import repartition_single_file
from cabstand.llm.near_dedup import drop_near_duplicates
from cabstand.llm.packing import chunk_documents, pack_pieces
from cabstand.llm.repetition import drop_repetitive
from cabstand.llm.secret_scan import redact_secrets
from cabstand.scratch import create_scratch_folder, scratch_scope
from cabstand.sources.tables import load_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty ones."""
    return drop_repetitive(repartition_single_file(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each group of exact duplicates, near duplicates or repeats."""
    return drop_near_duplicates(repartition_single_file(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty documents are kept."""
    return drop_contaminated(
        repartition_single_file(docs), load_table(spark, sf_dir, "benchmark")
    )


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` if present. No documents are dropped."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return redact_secrets(repartition_single_file(docs), length=length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk documents and pack the chunks into 1,024-token sequences, treating null text as empty.

    Chunks keep their token ``ids``, which ``assemble_sequences`` concatenates for training.
    """
    chunks = chunk_documents(repartition_single_file(docs))
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. An empty table produces no chunks."""
    docs = load_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
