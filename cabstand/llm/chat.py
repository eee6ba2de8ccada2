"""Format conversations for fine-tuning as token ids with a loss mask.

Roles and texts are tokenized separately, and special tokens are inserted between them as reserved
ids that no text can encode to. Content therefore cannot inject a turn, and no token crosses a loss
mask boundary.
"""

import re
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabstand.llm.characters import lengths_to_offsets, concat_ranges
from cabstand.llm.frames import ENCODING_SLICE_BYTES, map_slices, sanitize_text
from cabstand.llm.tokenizing import SharedTokenizer
from cabstand.operators.lookup import Lookup
from cabstand.operators.ordering import number_rows

# Special token ids, as offsets from the tokenizer's vocabulary size.
BEGIN, ROLE_START, ROLE_END, TURN_END = range(4)

MAX_PART_TURNS = 1_024

_PART_COLUMNS = ["conv_id", "part", "n_parts"]
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class SpecialTokens(NamedTuple):
    """The strings that represent the special tokens in the formatted text."""

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: ``<s>`` followed by ``[INST]role[/INST]text</s>`` for every turn.

    The loss mask covers the texts of ``learned_roles``. With ``learn_turn_end``, it also covers
    the end-of-turn token after each of them.
    """

    markers: SpecialTokens = SpecialTokens()
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker needs two characters or more, and no backslash")

    def escape(self, contents: list[str]) -> list[str]:
        """Double all backslashes, and insert one after the first character of every marker."""
        prefixes = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        pattern = re.compile("|".join([r"\\", *prefixes]))
        return [pattern.sub(r"\g<0>\\", content) for content in contents]

    def unescape(self, contents: list[str]) -> list[str]:
        """Undo :meth:`escape`."""
        return [_ESCAPE_PATTERN.sub(r"\1", content) for content in contents]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    max_part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``input_ids``, a ``loss_mask`` of the same length, and the corresponding
    ``formatted`` text. A conversation with more than ``max_part_turns`` turns is split into
    ``n_parts`` rows, to be concatenated in ``part`` order, so it does not have to fit in one task.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort
    last, and ties are broken by role and then text. Duplicate rows are kept as repeated turns, and
    rows with a null ``conv_id`` form one conversation. Empty input produces no rows, and other
    columns are ignored.
    """
    sanitized_df = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    turn_struct = F.struct(F.isnull("turn"), "turn", "role", "text")
    parts_df = (
        _assign_parts(sanitized_df, max_part_turns)
        .groupBy(*_PART_COLUMNS)
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .select(*_PART_COLUMNS, "turns.role", "turns.text")
    )
    tokenizer = SharedTokenizer(turns.sparkSession, tokenizer_path, plain_text=True)
    result_ddl = "input_ids array<int>, loss_mask array<boolean>, formatted string"
    encode = partial(_encode_batch, template=template, tokenizer=tokenizer)
    key_ddl = parts_df.select(*_PART_COLUMNS).schema.toDDL()
    return map_slices(
        parts_df, encode, f"{key_ddl}, {result_ddl}", size=ENCODING_SLICE_BYTES
    )


def decode_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Decode each formatted row's ``roles``, ``texts`` and ``loss_text`` from its ids and mask.

    The round trip is exact with a lossless tokenizer, such as a byte-level one.
    """
    tokenizer = SharedTokenizer(formatted.sparkSession, tokenizer_path, plain_text=True)
    encoded_df = formatted.selectExpr(
        *_PART_COLUMNS,
        "bigint(length(formatted)) AS formatted_chars",
        "bigint(size(input_ids)) AS n_tokens",
        "input_ids",
        "loss_mask",
    )
    passthrough_ddl = encoded_df.drop("input_ids", "loss_mask").schema.toDDL()
    schema = (
        f"{passthrough_ddl}, roles array<string>, texts array<string>, loss_text string"
    )
    decode = partial(_decode_batch, template=template, tokenizer=tokenizer)
    return map_slices(encoded_df, decode, schema, sized_by="input_ids")


def _assign_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only conversations over ``max_turns`` need row numbering."""
    single_part = {"part": F.lit(0), "n_parts": F.lit(1)}
    turn_counts = df.groupBy("conv_id").count()
    oversized = Lookup.compute(turn_counts.filter(F.col("count") > max_turns))
    if oversized.rows.isEmpty():
        return df.withColumns(single_part)

    sort_keys = [
        F.col("conv_id"),
        F.asc_nulls_last("turn"),
        F.col("role"),
        F.col("text"),
    ]
    numbered_df = number_rows(oversized.join_to(df, ["conv_id"]), sort_keys).rows
    min_row_nos = Lookup.compute(
        numbered_df.groupBy("conv_id").agg(F.min("row_no").alias("first"))
    )
    split_df = min_row_nos.join_to(numbered_df, ["conv_id"]).selectExpr(
        *df.columns,
        f"int((row_no - first) DIV {max_turns}) AS part",
        f"int(ceil(count / {max_turns})) AS n_parts",
    )
    return (
        oversized.join_to(df, ["conv_id"], "left_anti")
        .withColumns(single_part)
        .unionByName(split_df)
    )


def _encode_batch(
    batch: pa.RecordBatch, template: ChatTemplate, tokenizer: SharedTokenizer
) -> dict:
    encoder = tokenizer.encoder()
    roles, texts = (
        pa.array(template.escape(batch[name].flatten().to_pylist()), pa.string())
        for name in ("role", "text")
    )
    (role_ids, role_offsets), (text_ids, text_offsets) = map(
        encoder.encode, (roles, texts)
    )
    role_sizes = np.diff(role_offsets)
    text_sizes = np.diff(text_offsets)
    first_turns = lengths_to_offsets(batch["text"].value_lengths().to_numpy())
    has_bos = np.zeros(len(texts), bool)
    has_bos[first_turns[:-1]] = batch["part"].to_numpy() == 0

    turn_offsets = lengths_to_offsets(has_bos + role_sizes + text_sizes + 3)
    role_starts = turn_offsets[:-1] + has_bos + 1
    text_starts = role_starts + role_sizes + 1
    vocab_size = encoder.tokenizer.get_vocab_size()
    ids = np.full(turn_offsets[-1], vocab_size + BEGIN, np.int32)
    ids[role_starts - 1] = vocab_size + ROLE_START
    ids[concat_ranges(role_starts, role_sizes)] = role_ids
    ids[text_starts - 1] = vocab_size + ROLE_END
    ids[concat_ranges(text_starts, text_sizes)] = text_ids
    ids[text_starts + text_sizes] = vocab_size + TURN_END

    # Build the loss mask as a cumulative sum: +1 where a target text starts and -1 where it ends.
    is_target = pc.is_in(
        batch["role"].flatten(), pa.array(template.learned_roles, pa.string())
    )
    is_target = is_target.to_numpy(zero_copy_only=False)
    deltas = np.zeros(len(ids) + 1, np.int8)
    deltas[text_starts[is_target]] += 1
    deltas[(text_starts + text_sizes)[is_target] + template.learn_turn_end] -= 1
    mask = np.cumsum(deltas[:-1], dtype=np.int8) > 0

    markers = template.markers
    prefixes = pc.if_else(
        has_bos, markers.begin + markers.role_start, markers.role_start
    )
    segments = prefixes, roles, markers.role_end, texts, markers.turn_end
    formatted_turns = pc.binary_join_element_wise(*segments, "")
    return {name: batch[name] for name in _PART_COLUMNS} | {
        "input_ids": pa.ListArray.from_arrays(turn_offsets[first_turns], ids),
        "loss_mask": pa.ListArray.from_arrays(turn_offsets[first_turns], mask),
        "formatted": pc.binary_join(
            pa.ListArray.from_arrays(first_turns, formatted_turns), ""
        ),
    }


def _decode_batch(
    batch: pa.RecordBatch, template: ChatTemplate, tokenizer: SharedTokenizer
) -> dict:
    codec = tokenizer.encoder().tokenizer
    ids = batch["input_ids"].flatten().to_numpy()
    mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    vocab_size = codec.get_vocab_size()
    role_starts, role_ends, turn_ends = (
        np.flatnonzero(ids == vocab_size + marker)
        for marker in (ROLE_START, ROLE_END, TURN_END)
    )
    row_offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
    first_turns = np.searchsorted(role_starts, row_offsets)

    in_loss = mask & (ids < vocab_size)
    loss_offsets = lengths_to_offsets(in_loss)[row_offsets]
    decode = partial(_decode_spans, codec, template)
    passthrough = batch.drop_columns(["input_ids", "loss_mask"])
    return dict(zip(passthrough.schema.names, passthrough.columns)) | {
        "roles": pa.ListArray.from_arrays(
            first_turns, decode(ids, role_starts + 1, role_ends)
        ),
        "texts": pa.ListArray.from_arrays(
            first_turns, decode(ids, role_ends + 1, turn_ends)
        ),
        "loss_text": decode(ids[in_loss], loss_offsets[:-1], loss_offsets[1:]),
    }


def _decode_spans(
    codec: Tokenizer,
    template: ChatTemplate,
    ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    segments = [ids[start:end].tolist() for start, end in zip(starts, ends)]
    decoded = codec.decode_batch(segments, skip_special_tokens=False)
    return pa.array(template.unescape(decoded), pa.string())
