"""Join a lookup table to a large table whose join keys may be heavily skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cabstand.operators.skew import SALT, with_salt
from cabstand.scratch import materialize_with_metric
from cabstand.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20

# Approximate per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64

# In a shuffle join, a key is salted if it has at least this fraction of the large table's rows.
HOT_KEY_FRACTION = 0.002

# A stream cannot be scanned for hot keys in advance, so every key gets this many salt buckets.
STREAM_SALTS = 16


@dataclass(frozen=True)
class Lookup:
    """A lookup table that uses a broadcast join if small enough, or else a salted shuffle join."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def stored(cls, df: DataFrame) -> "Lookup":
        """Create a lookup from a DataFrame that is cheap to re-read, scanning it to estimate size."""
        [size_bytes] = df.select(_estimate_broadcast_bytes(df)).first()
        return cls(df, size_bytes <= MAX_BROADCAST_BYTES)

    @classmethod
    def compute(cls, df: DataFrame) -> "Lookup":
        """Materialize a DataFrame to a scratch table, estimating its size in the same pass."""
        materialized_df, size_bytes = materialize_with_metric(
            df, _estimate_broadcast_bytes(df)
        )
        return cls(materialized_df, size_bytes <= MAX_BROADCAST_BYTES)

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join with ``df`` as the left side. The join is null-safe: null keys match, as in ``groupBy``."""
        if self.is_small:
            return _join(df, F.broadcast(self.rows), keys, how)

        salt_count = (
            F.lit(STREAM_SALTS)
            if df.isStreaming
            else _salt_count_for_hot_keys(df, keys)
        )
        # Cast the join keys, since equal values only hash the same if their types match.
        cast_df = self.rows.withColumns(
            {k: F.col(k).cast(df.schema[k].dataType) for k in keys}
        )
        replicated_df = cast_df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return _join(with_salt(df, salt_count), replicated_df, [*keys, SALT], how).drop(
            SALT
        )


def _estimate_broadcast_bytes(df: DataFrame) -> Column:
    size_exprs = [f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"] + [
        f"nvl(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return F.expr(f"nvl(sum({' + '.join(size_exprs)}), 0)")


def _salt_count_for_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*keys)
    [hot_keys] = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_FRACTION).first()
    )
    return F.when(
        key_hash.isin(hot_keys), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*aliases.values())
