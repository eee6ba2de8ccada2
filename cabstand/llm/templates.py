"""Normalize texts into templates by replacing numbers, names and units with typed placeholders."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabstand.llm.characters import (
    CAPITAL,
    DIGIT,
    LETTER,
    SPACE,
    CharBuffer,
    Spans,
    is_one_of,
    runs,
    span_hashes,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Symbols and words for units of currency, length, mass, volume or time.
UNIT_SIGNS = "$€£¥%°"
UNIT_WORDS = """
    cent cents dollar dollars euro euros pound pounds yen rupee rupees percent degree degrees
    mm cm km millimeter millimeters millimetre millimetres centimeter centimeters centimetre
    centimetres meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles mph kph
    mg kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
"""

# Letters treated as units only when they directly follow a number.
UNIT_LETTERS = "m g l s h"

# Numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a after all an and answer are as at before both but by calculate can determine did do does each
    every explain find for from given he her his how however if in is it its let my no not now of on
    our question she since so solve some suppose that the their then there these they this those to
    was we were what when where which while who why with write you your
"""


def _hash_words(words: str) -> np.ndarray:
    chars = CharBuffer(pa.array([words]))
    return span_hashes(chars.points, runs(chars.kinds() != SPACE))


_UNIT_HASHES = _hash_words(UNIT_WORDS + " ".join(UNIT_SIGNS))
_UNIT_LETTERS, _NUMBERS, _OPENERS = map(
    _hash_words, (UNIT_LETTERS, NUMBER_WORDS, SENTENCE_STARTERS)
)

# Prefilter on the low 16 bits of the hash, so that most tokens skip the word list lookups.
_WORD_LIST_PREFILTER = np.zeros(2**16, bool)
_WORD_LIST_PREFILTER[
    np.concatenate([_UNIT_HASHES, _UNIT_LETTERS, _NUMBERS, _OPENERS]).astype(np.uint16)
] = True


class Tokens(NamedTuple):
    """Tokens for a batch of texts, as parallel arrays of text index, type and lowercased hash."""

    owners: np.ndarray
    types: np.ndarray
    values: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes with each slot (number, name or unit) replaced by its type."""
        return np.where(self.types == WORD, self.values, self.types)


def tokenize_texts(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return two tokenizations of the texts, both with punctuation removed.

    The first tags capitalised words as names. The second skips name detection, which makes it
    case-insensitive.
    """
    chars = CharBuffer(texts)
    char_classes = chars.kinds()
    spans = _token_spans(chars.points, char_classes)
    token_hashes = span_hashes(chars.lowered(), spans)
    candidate_idx = np.flatnonzero(_WORD_LIST_PREFILTER[token_hashes.astype(np.uint16)])

    def find_matches(hashes: np.ndarray) -> np.ndarray:
        return candidate_idx[np.isin(token_hashes[candidate_idx], hashes)]

    first_char_classes = char_classes[spans.starts]
    types = np.where(first_char_classes == DIGIT, NUMBER, WORD).astype(np.uint8)
    types[find_matches(_NUMBERS)] = NUMBER
    types[find_matches(_UNIT_HASHES)] = UNIT
    doc_idx = chars.owners(spans.starts)
    letter_idx = find_matches(_UNIT_LETTERS)
    follows_number = (types[letter_idx - 1] == NUMBER) & (
        doc_idx[letter_idx - 1] == doc_idx[letter_idx]
    )
    types[letter_idx[follows_number & (letter_idx > 0)]] = UNIT

    is_name = (
        (types == WORD)
        & (first_char_classes == CAPITAL)
        & (char_classes[spans.starts + 1] == LETTER)
    )
    is_name[find_matches(_OPENERS)] = False
    types_with_names = np.where(is_name, NAME, types)
    return (
        _merge_adjacent_slots(
            Tokens(doc_idx, types_with_names, token_hashes), spans, chars.points
        ),
        _merge_adjacent_slots(
            Tokens(doc_idx, types, token_hashes), spans, chars.points
        ),
    )


def _token_spans(code_points: np.ndarray, char_classes: np.ndarray) -> Spans:
    """Return spans of words, numbers (including inner periods and commas) and single unit symbols."""
    is_numeric = char_classes == DIGIT
    between_digits = np.flatnonzero(is_numeric[:-2] & is_numeric[2:]) + 1
    is_numeric[between_digits[is_one_of(code_points[between_digits], ".,")]] = True
    symbol_idx = np.flatnonzero((char_classes < DIGIT) & (char_classes != SPACE))
    unit_idx = symbol_idx[is_one_of(code_points[symbol_idx], UNIT_SIGNS)]

    in_token = is_numeric | (char_classes >= LETTER)
    split_after = is_numeric != np.roll(is_numeric, -1)
    in_token[unit_idx] = split_after[unit_idx] = split_after[unit_idx - 1] = True
    return runs(in_token, split_after)


def _merge_adjacent_slots(
    tokens: Tokens, spans: Spans, code_points: np.ndarray
) -> Tokens:
    """Merge adjacent slots of the same type, such as "Mary Jane" or "twenty-five".

    A merged name takes the hash of its last word, since the first may only be capitalised because
    it starts a sentence, as in "Later Tom".
    """
    merge_idx = (
        np.flatnonzero(
            (tokens.types[1:] == tokens.types[:-1]) & (tokens.types[1:] != WORD)
        )
        + 1
    )
    separator_idx = spans.ends[merge_idx - 1]
    merge_idx = merge_idx[
        (spans.starts[merge_idx] == separator_idx + 1)
        & is_one_of(code_points[separator_idx], " -")
    ]
    merged = Tokens(*(np.delete(column, merge_idx) for column in tokens))
    slot_idx = merge_idx - np.arange(len(merge_idx)) - 1
    is_name = tokens.types[merge_idx] == NAME
    np.add.at(merged.values, slot_idx, tokens.values[merge_idx])
    merged.values[slot_idx[is_name]] = tokens.values[merge_idx[is_name]]
    return merged
