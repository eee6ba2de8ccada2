"""Test DartMinHash against weighted Jaccard similarity, and clustering against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm.darts import WeightedSets, dart_minhash_signatures
from cabstand.llm.linking import (
    SimilaritySettings,
    cluster_texts,
    find_similarity_components,
)
from cabstand.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cabstand.operators import lookup
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    replace_random_words,
    collect_ordered_column,
    generate_text,
    make_df,
    with_clashing_columns,
    generate_words,
)


def brute_force_cluster_ids(texts):
    """Return the lowest index in each text's cluster, computed from all pairwise similarities."""
    tokenized = [text.lower().split() for text in texts]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            5 * (shingle_counts[left] & shingle_counts[right]).total()
            >= 4 * (shingle_counts[left] | shingle_counts[right]).total()
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.fixture(scope="module")
def corpus():
    """Return variably edited copies of two texts, a chain of edits, and texts sharing boilerplate."""
    texts = [
        replace_random_words(generate_text(20, seed % 2), seed % 7, seed)
        for seed in range(90)
    ]
    texts.append(generate_text(20, 2))
    for seed in range(25):
        texts.append(replace_random_words(texts[-1], 3, seed))
    return texts + [
        f"{generate_text(8, 3)} {generate_text(4, seed)}" for seed in range(10, 40)
    ]


def compute_signatures(*weights, length=4096):
    set_indices, element_indices = np.nonzero(weights)
    element_hashes = np.random.default_rng(0).integers(
        2**64, size=len(weights[0]), dtype=np.uint64
    )
    sets = WeightedSets(
        set_indices,
        element_hashes[element_indices],
        np.array(weights)[set_indices, element_indices],
    )
    return dart_minhash_signatures(sets, length)


@pytest.mark.parametrize("size", [3, 40, 3000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    first, second = np.random.default_rng(size).exponential(1.5, (2, size))
    second[0] = 0
    expected = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert np.equal(*compute_signatures(first, second)).mean() == pytest.approx(
        expected, abs=0.03
    )
    assert (compute_signatures(first, second)[1] == compute_signatures(second)[0]).all()


def test_single_block_clusters_match_brute_force(corpus):
    assert list(
        cluster_texts(pa.array(corpus), SimilaritySettings())
    ) == brute_force_cluster_ids(corpus)


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count():
    tokens = generate_words(14, 1)
    texts = [" ".join(tokens[:n]) for n in (14, 12)] + [
        "a b " * n for n in (10, 20, 22)
    ]
    assert list(cluster_texts(pa.array(texts), SimilaritySettings())) == [0, 0, 2, 3, 3]


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_limit"), [(2**23, 0), (12_000, 2**23)]
)
def test_clusters_match_brute_force(
    spark, monkeypatch, corpus, block_bytes, broadcast_limit
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_limit)
    settings = NearDuplicateSettings(block_bytes=block_bytes)
    clusters_df = cluster_near_duplicates(make_documents_df(spark, corpus), settings)
    expected = brute_force_cluster_ids(corpus)
    assert collect_ordered_column(clusters_df, "class_id") == expected
    assert collect_ordered_column(clusters_df, "class_size") == [
        expected.count(cluster_id) for cluster_id in expected
    ]


def test_finds_cross_block_links_without_shared_anchors(spark, corpus):
    rows = [(node, 0, [node], text) for node, text in enumerate(corpus)]
    texts_df = make_df(
        spark, rows, "node long, neighbourhood long, anchors array<long>, text string"
    )
    component_by_node = dict(
        find_similarity_components(
            texts_df, SimilaritySettings(), block_bytes=8_000
        ).collect()
    )
    components = [component_by_node.get(node, node) for node in range(len(corpus))]
    assert [
        components.index(component) for component in components
    ] == brute_force_cluster_ids(corpus)


def test_handles_edge_cases(spark):
    long_text = generate_text(6_000, 1)
    null_id_text = generate_text(5, 4)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "two words"),
        (4, "Two  WORDS"),
        (5, "two swords"),
    ]
    rows += [
        (6, long_text),
        (7, replace_random_words(long_text, 300, 1)),
        (8, long_text[:100_000] + generate_text(4_000, 2)),
    ]
    rows += [
        (9, generate_text(5, 3)),
        (9, generate_text(5, 3)),
        (None, generate_text(5, 3)),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows))

    clusters_df = cluster_near_duplicates(docs_df)
    actual = Counter((row.class_id, row.class_size) for row in clusters_df.collect())
    expected_sizes = {0: 3, 3: 2, 5: 1, 6: 2, 8: 1, 9: 3, None: 2}
    assert actual == {
        (cluster_id, size): size for cluster_id, size in expected_sizes.items()
    }
    assert_clashing_columns_preserved(clusters_df)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        3,
        5,
        6,
        8,
        9,
        None,
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
