"""The feature store: a Parquet table partitioned by pickup date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabstand.operators.skew import GroupSizes
from cabstand.schema import PICKUP_DATE
from cabstand.scratch import collect_bounded
from cabstand.sources.filesystem import ManagedFolder, SharedPath
from cabstand.sources.parquet import (
    check_schema,
    partitioned_writer,
    read_parquet,
    save_schema_if_absent,
    write_parquet,
)

MAX_DATES = 1_000_000

# Spark's directory names for a null partition value and for the streaming file sink's metadata log.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STREAM_METADATA_DIR = "_spark_metadata"

_REWRITE_JOURNAL_DIR = "_rewrites"


def in_date_range(start: date | str | None, end: date | str | None) -> Column:
    """Return a predicate for an inclusive ``pickup_date`` range. Either bound may be None."""
    condition = F.lit(True)
    if start:
        condition &= F.col(PICKUP_DATE) >= str(start)
    if end:
        condition &= F.col(PICKUP_DATE) <= str(end)
    return condition


def in_dates(dates: Sequence[str | None]) -> Column:
    """Return a predicate for ``pickup_date`` being in ``dates``, where None matches null."""
    condition = F.col(PICKUP_DATE).cast("string").isin([day for day in dates if day])
    return condition | F.isnull(PICKUP_DATE) if None in dates else condition


def collect_distinct_dates(df: DataFrame) -> list[str | None]:
    """Collect the distinct pickup dates in ``df`` as strings."""
    dates = df.select(PICKUP_DATE).distinct().select(F.col(PICKUP_DATE).cast("string"))
    return collect_bounded(dates, MAX_DATES, "pickup dates").column(0).to_pylist()


@dataclass(frozen=True)
class FeatureStore:
    """The feature store at ``path``. It has no primary key and assumes a single writer."""

    spark: SparkSession
    path: str

    def read(
        self, where: Column | str | None = None, limit: int | None = None
    ) -> DataFrame:
        """Read up to ``limit`` rows matching a predicate. A limit of 0 means no limit.

        A predicate on ``pickup_date`` enables partition pruning.
        """
        df = read_parquet(self.spark, self.path)
        if isinstance(where, Column) or where:
            df = df.filter(where)
        return df.limit(limit) if limit else df

    def replace(
        self,
        features: DataFrame,
        partitioned: bool = True,
        largest_dates: GroupSizes | None = None,
    ) -> None:
        """Overwrite the entire store with ``features``, dropping all existing partitions."""
        partition_by = [PICKUP_DATE] if partitioned else []
        write_parquet(
            features, self.path, partition_by, overwrite=True, largest=largest_dates
        )

    def append(self, features: DataFrame) -> None:
        """Append rows as new files without modifying existing ones."""
        self.prepare_for_change()
        write_parquet(features, self.path, [PICKUP_DATE])

    def overwrite_dates(self, features: DataFrame) -> None:
        """Overwrite the date partitions in ``features``, which must not be read from the store."""
        self.prepare_for_change()
        check_schema(features, self.path)
        self._swap_in(features)

    def rewrite_dates(self, dates: Sequence[str | None], features: DataFrame) -> None:
        """Replace the ``dates`` partitions with ``features``, which may be read from the store.

        The new data is staged and a journal entry is written first. If the job fails while
        partitions are being replaced, the next write completes the rewrite from the staged copy.
        """
        journal = self._folder(_REWRITE_JOURNAL_DIR)
        staging_dir = ManagedFolder(journal, "rows")
        features.write.parquet((staging_dir / "content").uri)
        rewrite_id = staging_dir.uri.rpartition("/")[2]
        (journal / f"{rewrite_id}.begun").create_json(list(dates))
        self._finish_rewrite(rewrite_id)
        staging_dir.remove()

    def prepare_for_change(self) -> None:
        """Check that date partitions can be written, and complete any interrupted rewrite."""
        names = SharedPath(self.spark, self.path).names()
        if _STREAM_METADATA_DIR in names:
            raise ValueError(
                f"{self.path} is filled by a stream, which would hide other writes"
            )
        if any(name.endswith(".parquet") for name in names):
            raise ValueError(
                f"{self.path} is not partitioned; date folders would hide its rows"
            )
        entries = set(self._folder(_REWRITE_JOURNAL_DIR).names())
        for rewrite_id, _, state in (entry.rpartition(".") for entry in entries):
            if state == "begun" and f"{rewrite_id}.done" not in entries:
                self._finish_rewrite(rewrite_id)

    def reserve_for_stream(self, schema: StructType) -> None:
        """Prepare the store as a streaming sink. Readers then see only files in the sink's log."""
        names = SharedPath(self.spark, self.path).names()
        if _STREAM_METADATA_DIR not in names and any(
            name[0] not in "_." for name in names
        ):
            raise ValueError(
                f"{self.path} holds rows written in batch, which a stream would hide"
            )
        save_schema_if_absent(self.spark, self.path, schema)

    def _finish_rewrite(self, rewrite_id: str) -> None:
        journal = self._folder(_REWRITE_JOURNAL_DIR)
        staged_df = self.spark.read.parquet((journal / rewrite_id / "content").uri)
        self._swap_in(staged_df)
        empty_df = staged_df.drop(PICKUP_DATE).limit(0)
        for day in set((journal / f"{rewrite_id}.begun").read_json()) - set(
            collect_distinct_dates(staged_df)
        ):
            partition_dir = self._folder(f"{PICKUP_DATE}={day or _NULL_PARTITION}")
            empty_df.write.mode("overwrite").parquet(partition_dir.uri)
        (journal / f"{rewrite_id}.done").create_json(True)

    def _swap_in(self, features: DataFrame) -> None:
        writer = partitioned_writer(features, [PICKUP_DATE])
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        save_schema_if_absent(self.spark, self.path, features.schema)

    def _folder(self, name: str) -> SharedPath:
        return SharedPath(self.spark, self.path) / name
