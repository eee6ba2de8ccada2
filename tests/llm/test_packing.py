"""Test encoding against the tokenizer, and packing against best-fit decreasing and known optima."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm.evolution import Island
from cabstand.llm.packing import (
    PackingSettings,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from cabstand.llm.tokenizing import Encoder
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    make_df,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "é",
    "'s",
    "7",
    ".",
    ",",
    "í",
    " ",
    " ",
    "\x85",
    "語",
    "😀",
]


def best_fit_decreasing(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        best_fit = min((space for space in free_space if space >= size), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - size)
    return len(free_space)


def generate_triplet_sizes(n_bins, seed):
    """Return sizes that exactly fill ``n_bins`` bins of 1000, an optimum best-fit decreasing misses."""
    first, second = (
        np.random.default_rng(seed).integers((380, 250), (490, 260), (n_bins, 2)).T
    )
    return np.concatenate([first, second, 1000 - first - second])


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [list(text_ids) for text_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(encoder, texts) == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    encoder = Encoder(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
    )
    expected = encoder.tokenizer.encode(
        generate_text(3, 1), add_special_tokens=False
    ).ids
    assert encode_texts(encoder, [generate_text(3, 1), ""]) == [expected, []]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(20, 21))
def test_packings_are_valid_and_no_worse_than_best_fit(sizes, capacity):
    island = Island(np.array(sizes), capacity, np.random.default_rng(0))
    initial_population = island.founders(3)
    population = island.evolve(initial_population, 3, births=10)
    for packing in [
        *population,
        island.cross(initial_population[0], initial_population[-1]),
    ]:
        assert (island.room(packing) >= 0).all() and (
            island.room(packing) < capacity
        ).all()
    assert initial_population[0].max() + 1 == best_fit_decreasing(sizes, capacity)
    assert (
        island.lower_bound()
        <= population[0].max() + 1
        <= initial_population[0].max() + 1
    )


def test_island_model_beats_best_fit_regardless_of_partitioning(spark):
    sizes = generate_triplet_sizes(80, seed=1).tolist()
    pieces_df = make_df(spark, enumerate(sizes), "doc_id long, length long")
    packing_settings = PackingSettings(capacity=1000, shard_pieces=120, epochs=3)
    packed_rows = sorted(pack_pieces(pieces_df, packing_settings).collect())
    assert (
        80
        <= len({row.sequence_id for row in packed_rows})
        < best_fit_decreasing(sizes, 1000) - 3
    )
    assert (
        sorted(pack_pieces(pieces_df.repartition(5), packing_settings).collect())
        == packed_rows
    )


def test_sequences_contain_every_document_token_exactly_once(spark, tokenizer):
    rows = [(n, generate_text(n % 9, n)) for n in range(60)]
    rows += [(60, "a" + " a" * 62), (61, generate_text(3_000, 1))]
    rows += [(62, None), (None, "no id"), (63, "twice"), (63, "twice")]
    docs_df = with_clashing_columns(make_df(spark, rows))
    packed_df = pack_pieces(
        chunk_documents(docs_df, 64), PackingSettings(capacity=64, shard_pieces=25)
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        starts = [max(end - 64, 0) for end in ends]
        for piece, (start, end) in enumerate(zip(starts, ends)):
            expected[doc_id, piece, start, tuple(ids[start:end])] += 1

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for row in packed_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        assert len(ids) <= 64
        actual[
            row.doc_id, row.piece, row.start, tuple(ids[row.offset :][: row.length])
        ] += 1
    assert actual == expected


def test_handles_edge_cases(spark):
    assert pack_pieces(chunk_documents(make_documents_df(spark, []))).collect() == []
    full_pieces_df = with_clashing_columns(
        make_df(spark, [(1024,), (1024,)], "length long")
    )
    assert_clashing_columns_preserved(pack_pieces(full_pieces_df))
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, [(None,), (0,), (1025,), (7,)], "length long"))
