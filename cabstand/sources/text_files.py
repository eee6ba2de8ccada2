"""Read text files with line positions, without shuffling or materializing the data."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstand.operators.columns import create_small_df
from cabstand.operators.ordering import POSITION_MASK
from cabstand.scratch import materialize_with_metric

LINE_POSITION_COLUMNS = ("file_name", "_block", "_position")

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_UNSPLIT_PARTITION_BYTES = "1p"


@dataclass(frozen=True)
class TextFiles:
    """A set of text files specified by file paths, directories or globs.

    A line is identified by its ``file_name``, the starting byte offset of its ``_block``, and
    its ``_position`` within that block.
    """

    spark: SparkSession
    paths: Sequence[str]

    @classmethod
    def named(cls, spark: SparkSession, files: Sequence[str]) -> "TextFiles":
        """Create an instance from literal file paths, escaping any glob characters."""
        return cls(spark, [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files])

    def lines(self) -> DataFrame:
        """Read every ``line_text`` with its position. Large files are split across tasks."""
        return self._scan(self.spark.conf.get(_MAX_PARTITION_BYTES_KEY), F.lit(True))

    def lines_of(self, file_name: str) -> DataFrame:
        """Read one file's lines in order in a single task, so a limit stops the scan early."""
        return self._scan(
            _UNSPLIT_PARTITION_BYTES, F.col("_metadata.file_path") == file_name
        )

    def first_lines(self) -> DataFrame:
        """Return the first ``line_text`` of each non-empty file, reading only its beginning."""
        lines = self._scan(_UNSPLIT_PARTITION_BYTES, F.lit(True)).select(
            "file_name", "line_text"
        )
        # A limit is planned as a GlobalLimit over a per-task LocalLimit. Keep only the LocalLimit.
        local_limit = lines.limit(1)._jdf.logicalPlan().child()
        dataset_class = getattr(self.spark._jvm, "org.apache.spark.sql.classic.Dataset")
        return DataFrame(
            dataset_class.ofRows(self.spark._jsparkSession, local_limit), self.spark
        )

    def with_line_numbers(self, lines: DataFrame) -> DataFrame:
        """Add a 1-based ``line_no``. Only lines past a file's first block need a counting scan."""
        min_offset_expr = F.min(F.when(F.col("_block") > 0, F.col("_block")))
        lines, min_block_offset = materialize_with_metric(lines, min_offset_expr)
        if min_block_offset is None:
            return lines.withColumn("line_no", F.col("_position") + 1)

        is_split = F.col("_metadata.file_size") > min_block_offset
        block_counts = (
            self._scan(self.spark.conf.get(_MAX_PARTITION_BYTES_KEY), is_split)
            .groupBy(*LINE_POSITION_COLUMNS[:2])
            .count()
        )
        running_total = F.sum("count").over(
            Window.partitionBy("file_name").orderBy("_block")
        )
        line_offsets = block_counts.select(
            *LINE_POSITION_COLUMNS[:2],
            (running_total - F.col("count")).alias("_earlier"),
        )
        joined = lines.join(line_offsets, list(LINE_POSITION_COLUMNS[:2]), "left")
        return joined.withColumn("line_no", F.expr("nvl(_earlier, 0) + _position + 1"))

    def _scan(self, block_size: str, file_filter: Column) -> DataFrame:
        """Scan with one task per block, so a row's partition index is its position in the block.

        File splits follow the configuration of the session that creates the scan. Setting the
        file open cost to the block size stops Spark from packing two blocks into one partition.
        """
        scan_session = self.spark.newSession()
        scan_session.conf.set(_MAX_PARTITION_BYTES_KEY, block_size)
        scan_session.conf.set("spark.sql.files.openCostInBytes", block_size)
        scan_session.conf.unset("spark.sql.files.maxPartitionNum")
        text_df = scan_session.read.text(
            list(self.paths), lineSep="\n", recursiveFileLookup=True
        )
        lines = text_df.filter(file_filter).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS _block",
            f"monotonically_increasing_id() & {POSITION_MASK} AS _position",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        )
        # Union onto an empty DataFrame so that downstream operations use the caller's session.
        return create_small_df(self.spark, [], lines.schema.toDDL()).union(lines)
