"""Streaming deduplication that handles hot keys and arbitrarily late duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update mode.

    Rows with equal keys are treated as duplicates. Streaming ``dropDuplicates`` would send all
    rows of a hot key to one task, whereas an aggregation combines them before the shuffle.
    ``current_timestamp`` is fixed per micro-batch, so a key is new if it has only one timestamp.
    There is no watermark, as duplicates may be arbitrarily late; the state keeps one row per key.
    """
    first_values = [F.first(name).alias(name) for name in stream.columns if name != key]
    return (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy(key)
        .agg(*first_values, (F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .select(*stream.columns)
    )
