"""Tests for URL rules, word segmentation and the URL classifier. All sites are fictional."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cabstand.llm.queries import URL_RULES
from cabstand.llm.segmentation import (
    count_words,
    viterbi_segment,
    segment_names,
    word_cost,
)
from cabstand.llm.url_filter import ALLOW, BLOCK, Rule, fit_naive_bayes, classify_urls
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    collect_ordered_column,
    make_df,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string"
SPAM_WORDS = "lucky bonus spin cheap win".split()
BENIGN_WORDS = "garden city library school news".split()
NEUTRAL_WORDS = "best online world my".split()


@pytest.fixture(scope="module")
def word_counts(spark):
    return make_df(
        spark,
        [(word, 50) for word in SPAM_WORDS + BENIGN_WORDS + NEUTRAL_WORDS],
        "word string, count long",
    )


def enumerate_segmentations(name):
    if not name:
        return [[]]
    return [
        [name[:n], *rest]
        for n in range(1, len(name) + 1)
        for rest in enumerate_segmentations(name[n:])
    ]


@given(
    st.text("ab", min_size=1, max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 60)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, counts):
    def total_cost(words):
        return sum(word_cost(word, counts, 1000) for word in words)

    segmentation = viterbi_segment(name, counts, 1000)
    assert "".join(segmentation) == name
    assert total_cost(segmentation) == pytest.approx(
        min(map(total_cost, enumerate_segmentations(name)))
    )


def test_segments_names_using_page_vocabulary(spark):
    html = "<p id=cheappills>Cheap pills&amp;roads, ro été</p><script>if(a<b)ads()</script> cheap"
    counts_df = count_words(make_df(spark, [(html,), (None,)], "html string"))
    assert dict(counts_df.collect()) == {"cheap": 2, "pills": 1, "roads": 1, "ro": 1}
    names_df = make_df(
        spark, zip(["cheappills", "qzxroads", "qzx", "", None]), "name string"
    )
    assert dict(segment_names(names_df, counts_df).collect()) == {
        "cheappills": ["cheap", "pills"],
        "qzxroads": ["qzx", "roads"],
        "qzx": ["qzx"],
    }


def test_weights_are_smoothed_log_likelihood_ratios(spark):
    rows = [(["a", "a", "b"], True), (["b"], False), (["c"], False)]
    labelled_df = make_df(spark, rows, "tokens array<string>, blocked boolean")
    model = fit_naive_bayes(labelled_df, smoothing=1)
    expected_ratios = {
        "a": (3 / 6) / (1 / 5),
        "b": (2 / 6) / (2 / 5),
        "c": (1 / 6) / (2 / 5),
    }
    assert model.prior == pytest.approx(math.log(2 / 3))
    actual_ratios = {
        token: math.exp(weight) for token, weight in model.weights.rows.collect()
    }
    assert actual_ratios == pytest.approx(expected_ratios)


def test_classifies_unseen_concatenations_from_labelled_examples(spark, word_counts):
    labelled_urls = [
        (f"http://{first}{filler}{second}.example/", topic is SPAM_WORDS)
        for topic in (SPAM_WORDS, BENIGN_WORDS)
        for first in topic
        for filler in NEUTRAL_WORDS
        for second in topic
    ]
    random.Random(1).shuffle(labelled_urls)
    examples_df = make_df(
        spark,
        [*labelled_urls[:60], (labelled_urls[0][0], None)],
        "url string, blocked boolean",
    )
    pages_df = make_df(
        spark,
        [(page_id, url) for page_id, (url, _) in enumerate(labelled_urls[60:])],
        PAGE_SCHEMA,
    )
    verdicts = collect_ordered_column(
        classify_urls(pages_df, word_counts, examples=examples_df), "verdict", "page_id"
    )
    assert verdicts == [
        BLOCK if blocked else ALLOW for _, blocked in labelled_urls[60:]
    ]


def test_learns_words_cooccurring_with_blocklist_when_no_examples_given(
    spark, word_counts
):
    spam_hosts = [
        f"{first}casino{second}" for first in SPAM_WORDS for second in SPAM_WORDS
    ] + ["luckyspinbonus"]
    benign_hosts = [
        first + second
        for first in BENIGN_WORDS + NEUTRAL_WORDS
        for second in BENIGN_WORDS
    ]
    pages_df = make_df(
        spark,
        enumerate(f"https://{host}.example/" for host in spam_hosts + benign_hosts),
        PAGE_SCHEMA,
    )
    verdicts = collect_ordered_column(
        classify_urls(pages_df, word_counts), "verdict", "page_id"
    )
    assert verdicts == [BLOCK] * len(spam_hosts) + [ALLOW] * len(benign_hosts)


def test_applies_rules_and_handles_edge_case_urls(spark, word_counts):
    long_host = "garden" * 500
    cases = [
        (
            "https://WWW.Example.ORG/es/1?q=/a",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", ALLOW),
        ("http://casino.com/FR/", "casino.com", "/FR/", None, BLOCK),
        ("http://É.org?next=http://a.com/de/", "É.org", "", None, ALLOW),
        ("http://tie.net/", "tie.net", "/", "tie.net/", BLOCK),
        (f"ftp://{long_host}/\n", long_host, "/\n", None, ALLOW),
        *[(url, "", "", None, ALLOW) for url in (None, None, "", "example.org/es/")],
    ]
    rules = [*URL_RULES, Rule(ALLOW, "tie.net"), Rule(BLOCK, "tie.net")]
    pages_df = with_clashing_columns(
        make_df(spark, enumerate(case[0] for case in cases), PAGE_SCHEMA)
    )
    classified_df = classify_urls(pages_df, word_counts, rules)
    actual_df = classified_df.orderBy("page_id").select(
        "url", "host", "path", "rule", "verdict"
    )
    assert [tuple(row) for row in actual_df.collect()] == cases
    assert_clashing_columns_preserved(classified_df)
    assert (
        classify_urls(make_df(spark, [], PAGE_SCHEMA), word_counts.limit(0)).collect()
        == []
    )
