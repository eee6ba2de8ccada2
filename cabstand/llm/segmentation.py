"""Word segmentation of names such as "cheappills" using a unigram language model."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.lookup import Lookup
from cabstand.scratch import materialize

MAX_WORD_LETTERS = 20

# The probability of an out-of-vocabulary word is divided by this factor for each letter.
_UNKNOWN_LETTER_ODDS = 10

_MARKUP_PATTERN = r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<[^<>]*+>|&#?\w{1,10};"


def count_words(pages: DataFrame, column: str = "html") -> DataFrame:
    """Return the ``count`` of each lowercased ASCII ``word`` in an HTML or plain text column."""
    visible_text = F.regexp_replace(F.col(column).cast("string"), _MARKUP_PATTERN, " ")
    words_df = pages.select(
        F.explode(F.split(visible_text, r"[^a-zA-Z\x{C0}-\x{1FFF}]++")).alias("word")
    )
    n_bytes = F.octet_length("word")
    ascii_words_df = words_df.filter(
        n_bytes.between(1, MAX_WORD_LETTERS) & (n_bytes == F.length("word"))
    )
    return ascii_words_df.groupBy(F.lower("word").alias("word")).count()


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into ``words`` using the Viterbi algorithm.

    The vocabulary stays in a DataFrame, so it can be any size: each name's substrings are joined to
    it, and the name is decoded using the matches. Consecutive out-of-vocabulary letters stay
    together. Ties are broken in favour of the longer last word.
    """
    vocab = Lookup.compute(
        word_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    [total_count] = vocab.rows.selectExpr("nvl(sum(count), 0) + 2").first()

    names = materialize(names.select("name").filter("name != ''").distinct())
    names = names.withColumn("key", F.xxhash64("name"))
    truncated_suffixes = F.regexp_extract_all(
        "name", F.lit(f"(?s)(?=(.{{1,{MAX_WORD_LETTERS}}}))")
    )
    substrings_df = (
        names.select("key", F.explode(truncated_suffixes).alias("onward"))
        .selectExpr("*", "explode(sequence(1, length(onward))) AS letters")
        .selectExpr("key", "left(onward, letters) AS word")
    )
    matched_df = vocab.join_to(substrings_df, ["word"])
    lattices_df = matched_df.groupBy("key").agg(
        F.collect_set(F.struct("word", "count")).alias("known")
    )

    @F.arrow_udf("array<string>")
    def segment_udf(names: pa.Array, lattices: pa.Array) -> pa.Array:
        segmentations = [
            viterbi_segment(
                name,
                {entry["word"]: entry["count"] for entry in lattice or ()},
                total_count,
            )
            for name, lattice in zip(names.to_pylist(), lattices.to_pylist())
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    return names.join(lattices_df, "key", "left").select(
        "name", segment_udf("name", "known").alias("words")
    )


def viterbi_segment(
    name: str, counts: dict[str, int], total_count: int
) -> Sequence[str]:
    """Return the segmentation of ``name`` that maximizes the product of word probabilities."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(end - MAX_WORD_LETTERS, 0), end)
        costs = (
            best[start][0] + word_cost(name[start:end], counts, total_count)
            for start in starts
        )
        best.append(min(zip(costs, starts)))

    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def word_cost(word: str, counts: dict[str, int], total_count: int) -> float:
    """Return the negative log probability of a word in a corpus of ``total_count`` words."""
    if word in counts:
        return math.log(total_count / counts[word])
    return math.log(total_count) + len(word) * math.log(_UNKNOWN_LETTER_ODDS)
