"""Classify URLs with allow/block rules, falling back to naive Bayes on host and path tokens."""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.frames import isolate_columns, restore_columns, sanitize_text
from cabstand.llm.segmentation import segment_names
from cabstand.operators.columns import create_small_df
from cabstand.operators.lookup import Lookup
from cabstand.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate adult, gambling, pharmacy, advertising and piracy sites.
BLOCKED_WORDS = tuple("""
    adult escort escorts hentai porn porno xxx
    bets betting casino casinos jackpot poker roulette slots
    cialis pills viagra
    ads adserver backlinks payday spam
    keygen torrent torrents warez
    """.split())

# Pseudo-count for each blocked word, so that word segmentation recognizes it in any corpus.
_SEED_COUNT = 100

_ADDRESS_COLUMNS = ["host", "path"]


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """A naive Bayes model: the log odds of blocking are ``prior`` plus each ``token``'s ``weight``."""

    prior: float
    weights: Lookup


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` columns for each URL.

    The longest matching rule applies, with block rules winning ties. If no rule matches, a URL is
    blocked when its predicted probability exceeds 0.5. Host and path are segmented into tokens
    using ``word_counts``. The classifier is trained on ``examples``, which has ``url`` and
    ``blocked`` columns. Without examples it is trained on all pages, labelling hosts that contain
    a blocked word as blocked, so it also learns the words that co-occur with them.

    A null URL, or one without ``://``, has an empty host and path and gets the prior. Examples with
    a null label are ignored. Addresses are deduplicated for training, and rows with the same
    address get the same result. URLs are not truncated. Empty input gives empty output, and
    existing columns with the same name as an output column are overwritten.
    """
    parsed_df = isolate_columns(pages, **split_url(url_col))
    addresses = parsed_df.select(*_ADDRESS_COLUMNS)
    if examples is not None:
        examples = isolate_columns(
            examples, **split_url("url"), blocked=F.col("blocked").cast("boolean")
        )
        examples = examples.select(*_ADDRESS_COLUMNS, "blocked").dropna().distinct()
        addresses = addresses.unionByName(examples.drop("blocked"))

    seed_counts = [(word, _SEED_COUNT) for word in blocked_words]
    seed_counts = create_small_df(
        pages.sparkSession, seed_counts, "word string, count long"
    )
    vocabulary = word_counts.select("word", "count").union(seed_counts)
    tokens_df = materialize(tokenize_addresses(addresses, vocabulary))
    if examples is None:
        blocked_tokens = F.lit([f"host:{word}" for word in blocked_words]).cast(
            "array<string>"
        )
        labelled_df = tokens_df.withColumn(
            "blocked", F.arrays_overlap("tokens", blocked_tokens)
        )
    else:
        labelled_df = tokens_df.join(examples, _ADDRESS_COLUMNS)

    scores = Lookup.compute(score_addresses(tokens_df, fit_naive_bayes(labelled_df)))
    scored_df = scores.join_to(parsed_df, _ADDRESS_COLUMNS).withColumn(
        "fit", _longest_matching_rule(rules)
    )
    predicted_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return restore_columns(
        scored_df,
        pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("fit.rule"),
        verdict=F.coalesce("fit.verdict", predicted_verdict),
        block_probability=F.col("block_probability"),
    )


def split_url(url_col: str) -> dict[str, Column]:
    """Extract a URL's ASCII-lowercased ``host`` and its ``path`` without query or fragment."""
    host, path = (
        F.regexp_extract(sanitize_text(url_col), "://([^/?#]*+)([^?#]*+)", group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def tokenize_addresses(addresses: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return the ``tokens``, such as "host:casino", of each distinct ``host`` and ``path``."""
    addresses = materialize(
        addresses.distinct().withColumn("address", F.xxhash64(*_ADDRESS_COLUMNS))
    )
    names_df = addresses.unpivot(
        "address", _ADDRESS_COLUMNS, "field", "value"
    ).selectExpr(
        "address",
        "field",
        "explode(regexp_extract_all(lower(value), '[a-z]++', 0)) AS name",
    )
    tokens_df = (
        Lookup.compute(segment_names(names_df, word_counts))
        .join_to(names_df, ["name"])
        .select("address", "field", F.explode("words").alias("word"))
        .groupBy("address")
        .agg(
            F.sort_array(F.collect_list(F.concat_ws(":", "field", "word"))).alias(
                "tokens"
            )
        )
    )
    joined_df = addresses.join(tokens_df, "address", "left")
    return joined_df.select(
        *_ADDRESS_COLUMNS, F.coalesce("tokens", F.array()).alias("tokens")
    )


def fit_naive_bayes(labelled_df: DataFrame, smoothing: float = 0.1) -> UrlModel:
    """Fit multinomial naive Bayes with additive smoothing on ``tokens`` and a ``blocked`` label."""
    class_counts = [
        F.expr("count_if(blocked) AS bad"),
        F.expr("count_if(NOT blocked) AS good"),
    ]
    tokens_df = labelled_df.select("blocked", F.explode("tokens").alias("token"))
    counts_df = materialize(tokens_df.groupBy("token").agg(*class_counts))
    blocked_rows, allowed_rows = labelled_df.agg(*class_counts).first()
    totals_df = counts_df.selectExpr(
        "count(*)", "nvl(sum(bad), 0)", "nvl(sum(good), 0)"
    )
    vocab_size, blocked_total, allowed_total = totals_df.first()

    def log_likelihood(count_col: str, total: int) -> Column:
        return F.log((F.col(count_col) + smoothing) / (total + smoothing * vocab_size))

    # If either class has no tokens, no token can discriminate between them, so all weights are zero.
    weight = (
        log_likelihood("bad", blocked_total) - log_likelihood("good", allowed_total)
        if blocked_total and allowed_total
        else F.lit(0.0)
    )
    prior = math.log((blocked_rows + smoothing) / (allowed_rows + smoothing))
    return UrlModel(
        prior, Lookup.stored(counts_df.select("token", weight.alias("weight")))
    )


def score_addresses(addresses: DataFrame, model: UrlModel) -> DataFrame:
    """Compute ``block_probability`` for :func:`tokenize_addresses` rows, ignoring unseen tokens."""
    keyed_df = addresses.withColumn("address", F.xxhash64(*_ADDRESS_COLUMNS))
    tokens_df = keyed_df.select("address", F.explode("tokens").alias("token"))
    weighted_df = model.weights.join_to(tokens_df, ["token"])
    evidence_df = weighted_df.groupBy("address").agg(F.sum("weight").alias("evidence"))
    log_odds = model.prior + F.coalesce("evidence", F.lit(0.0))
    probability = (1 / (1 + F.exp(-log_odds))).alias("block_probability")
    return keyed_df.join(evidence_df, "address", "left").select(
        *_ADDRESS_COLUMNS, probability
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{host.lower()}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
