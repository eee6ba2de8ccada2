"""Tokenize text on the executors using a tokenizer file broadcast from the driver."""

import json
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cabstand.llm.characters import lengths_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# An encoder caches token ids per word until its cached words reach this many bytes.
_MAX_CACHE_BYTES = 8 * 2**20

_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωА-я]+$"

# Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100 up.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


class SharedTokenizer:
    """A ``tokenizers`` JSON file broadcast to the executors, by default from ``TOKENIZER_DIR``.

    If ``plain_text`` is set, special token strings are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, plain_text: bool = False
    ):
        tokenizer_file = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer_file.read_text("utf-8")}
        )
        self._plain_text = plain_text

    def encoder(self) -> "Encoder":
        """Return this Python worker's encoder, cached in the broadcast value for reuse across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                worker_state["definition"], self._plain_text
            )
        return worker_state["encoder"]


class Encoder:
    """A tokenizer wrapper that caches token ids per word and produces identical output."""

    def __init__(self, definition: str, plain_text: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_text
        self._by_word = _uses_byte_level_pretokenizer(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = texts.cast(pa.large_string())
        if not self._by_word:
            ids, lengths = self._tokenize(texts)
            return ids, lengths_to_offsets(lengths)

        words, word_offsets = _pretokenize(texts)
        num_cached = len(self._words)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        new_ids, new_lengths = self._tokenize(dict_array.dictionary[num_cached:])
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate(
            [self._offsets[:-1], self._offsets[-1] + lengths_to_offsets(new_lengths)]
        )
        if self._words.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids, self._offsets = dict_array.dictionary, ids, offsets

        word_indices = dict_array.indices[num_cached:].to_numpy()
        lengths = np.diff(offsets)[word_indices]
        return (
            ids[concat_ranges(offsets[word_indices], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def _tokenize(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``strings`` and the token count of each string.

        Plain words skip pre-tokenization and go directly to the model, which is three times as fast.
        """
        ids = array("I")
        lengths = []
        model = self.tokenizer.model
        plain_mask = pc.and_(
            pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN), self._by_word
        )
        for string, is_plain in zip(
            strings.to_numpy(zero_copy_only=False), np.asarray(plain_mask)
        ):
            if is_plain:
                byte_level_word = (
                    string.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
                token_ids = [token.id for token in model.tokenize(byte_level_word)]
            else:
                token_ids = self.tokenizer.encode_batch_fast(
                    [string], add_special_tokens=False
                )[0].ids
            ids.extend(token_ids)
            lengths.append(len(token_ids))
        return np.array(ids, np.uint32), np.array(lengths, np.int64)


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Return whether byte-level BPE pre-tokenization is used and no token can span two words."""
    pretokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not pretokenizer["add_prefix_space"]
        and not any(token["rstrip"] or token["lstrip"] for token in added_tokens)
        and not any(token["content"].isalpha() for token in added_tokens)
        and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
    )


def _pretokenize(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into words at guaranteed token boundaries, without copying the data.

    Splits occur before a space or newline that follows a visible character, between a letter and a
    period or comma, and between a single newline and a letter.
    Also returns the index of each text's first word, followed by the total word count.
    """
    _, offsets, data = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]

    # Only printable ASCII and two-byte characters from U+00C0 up are treated as visible.
    is_visible = (content > 0x20) & (content < 0x7F)
    is_visible[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    is_letter = (content | 0x20) - ord("a") < 26
    is_newline = content == ord("\n")
    is_period_or_comma = (content == ord(".")) | (content == ord(","))

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_newline | (content == ord(" ")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_period_or_comma[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *map(pa.py_buffer, (boundaries, content))
    )
    return words, np.searchsorted(boundaries, text_offsets)
