"""Tests for the randomness checks and thresholds used in secret scanning. All credentials are fake."""

import random

import pytest

from cabstand.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
    uniformity_test,
)
from tests.llm.corpora import (
    make_df,
)


def generate_secret(encoding, length, seed):
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


@pytest.mark.parametrize(
    "statistic, freedom", [(3.841, 1), (5.991, 2), (11.07, 5), (82.53, 63)]
)
def test_chi_squared_tail_matches_five_percent_critical_values(statistic, freedom):
    assert chi_squared_tail(statistic, freedom) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [24, 400])
def test_p_values_of_random_keys_are_approximately_uniform(encoding, length):
    p_values = [
        randomness_p_value(generate_secret(encoding, length, seed), encoding)
        for seed in range(400)
    ]
    assert 0.4 < sum(p_value > 0.5 for p_value in p_values) / len(p_values) < 0.62
    assert sum(p_value < 0.001 for p_value in p_values) <= 6
    assert infer_encoding(generate_secret(encoding, 400, 0)) == encoding


def test_each_randomness_check_detects_its_target_pattern():
    assert uniformity_test("0123456789abcdef" * 4, ENCODINGS["hex"]) == 1
    assert uniformity_test("00f0" * 16, ENCODINGS["hex"]) < 1e-6
    assert runs_test([0, 15] * 20, 16) < 1e-6
    assert serial_correlation_test(list(range(60))) < 1e-6
    assert randomness_p_value("a" * 30, "hex") < 1e-6
