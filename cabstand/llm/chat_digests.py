"""Digests of formatted conversations, used to validate a training set against its source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.llm.frames import map_batches

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_tokens long"
)
_ROWS_PER_BATCH = 10_000


def conversation_digests(decoded: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`~cabstand.llm.chat.decode_conversations` by conversation.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline, and
    ``loss_sha256`` covers all text selected by the loss mask. Single-part conversations are hashed
    before the shuffle. A multi-part conversation must be hashed in order, so its parts are streamed
    through one task.
    """
    parts_df = decoded.selectExpr(
        "*",
        "bigint(size(roles)) AS n_turns",
        "bigint(length(loss_text)) AS loss_chars",
        r"concat_ws('', zip_with(roles, texts, (r, t) -> concat(r, '\n', t, '\n'))) AS transcript",
    ).selectExpr(
        "conv_id",
        "part",
        *_COUNT_COLUMNS,
        *(
            f"if(n_parts = 1, sha2({source}, 256), NULL) AS {name}"
            for name, source in _DIGEST_SOURCE_COLUMNS.items()
        ),
        *(
            f"if(n_parts = 1, '', {source}) AS {source}"
            for source in _DIGEST_SOURCE_COLUMNS.values()
        ),
    )
    schema = StructType(
        [parts_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        aggregated = (
            _aggregate_parts(group) for _, group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(aggregated, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(sorted_df, compute_digests, schema)


def _aggregate_parts(parts: Iterable[dict]) -> dict:
    totals = dict.fromkeys(_COUNT_COLUMNS, 0)
    hashers = {name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS}
    for part in parts:
        for name in _COUNT_COLUMNS:
            totals[name] += part[name]
        for name, source in _DIGEST_SOURCE_COLUMNS.items():
            hashers[name].update(part[source].encode())
    digests = {
        name: part[name] or hashers[name].hexdigest() for name in _DIGEST_SOURCE_COLUMNS
    }
    return {"conv_id": part["conv_id"]} | totals | digests
