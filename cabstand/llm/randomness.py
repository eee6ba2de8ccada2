"""Statistical tests of whether a string was sampled uniformly from an encoding's alphabet."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import digits

# Vowels get their own class because they are far more common in natural language than in random text.
_LOWER = ("aeiou", "bcdfghjklmnpqrstvwxyz")
_UPPER = ("AEIOU", "BCDFGHJKLMNPQRSTVWXYZ")

# Character classes of the encodings used for secret keys, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (*_UPPER, "234567"),
    "base36": (digits, *_LOWER),
    "upper_base36": (digits, *_UPPER),
    "base62": (digits, *_UPPER, *_LOWER),
    "base64": (*_UPPER, *_LOWER, digits, "+/"),
    "base64url": (*_UPPER, *_LOWER, digits, "-_"),
}

# The chi-squared approximation needs a minimum expected count per cell, so short strings use fewer cells.
_MIN_EXPECTED_PER_CELL = 4

_MIN_P_VALUE = 1e-300
_ALPHABETS = {name: "".join(classes) for name, classes in ENCODINGS.items()}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet covering the token's characters, or None."""
    return next(
        (name for name, alphabet in _ALPHABETS.items() if not token.strip(alphabet)),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the p-value for the null hypothesis that the token is uniformly random.

    Combines the uniformity, runs and serial correlation tests using Fisher's method.
    """
    alphabet = _ALPHABETS[encoding]
    values = [alphabet.index(char) for char in token]
    p_values = (
        uniformity_test(token, ENCODINGS[encoding]),
        runs_test(values, len(alphabet)),
        serial_correlation_test(values),
    )
    return chi_squared_tail(
        -2 * sum(math.log(max(p, _MIN_P_VALUE)) for p in p_values), 2 * len(p_values)
    )


def uniformity_test(token: str, char_classes: Sequence[str]) -> float:
    """Run Pearson's chi-squared test for uniformity, binning each character class into cells."""
    counts = Counter(token)
    expected_per_char = len(token) / sum(map(len, char_classes))
    statistic, total_cells = 0.0, 0
    for char_class in char_classes:
        n_cells = (
            int(len(char_class) * min(expected_per_char / _MIN_EXPECTED_PER_CELL, 1))
            or 1
        )
        for cell in range(n_cells):
            cell_chars = char_class[
                len(char_class)
                * cell
                // n_cells : len(char_class)
                * (cell + 1)
                // n_cells
            ]
            expected = expected_per_char * len(cell_chars)
            statistic += (
                sum(counts[char] for char in cell_chars) - expected
            ) ** 2 / expected
        total_cells += n_cells
    return chi_squared_tail(statistic, total_cells - 1)


def runs_test(values: Sequence[int], size: int) -> float:
    """Test the number of runs above and below the midpoint of an alphabet of even ``size``."""
    n_transitions = sum(
        (2 * first < size) != (2 * second < size) for first, second in pairwise(values)
    )
    n_pairs = len(values) - 1
    return _two_sided_p_value((2 * n_transitions - n_pairs) / math.sqrt(n_pairs))


def serial_correlation_test(values: Sequence[int]) -> float:
    """Run Knuth's circular lag-1 serial correlation test. A constant sequence has p-value 0."""
    n, total = len(values), sum(values)
    scaled_variance = n * math.sumprod(values, values) - total**2
    if not scaled_variance:
        return 0.0
    correlation = (
        n * math.sumprod(values, [*values[1:], values[0]]) - total**2
    ) / scaled_variance
    std_dev = math.sqrt(n * (n - 3) / (n + 1)) / (n - 1)
    return _two_sided_p_value((correlation + 1 / (n - 1)) / std_dev)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function at ``statistic`` for ``dof`` degrees of freedom."""
    half_stat, is_odd = statistic / 2, dof % 2
    if half_stat <= 0:
        return 1.0
    powers = (i + is_odd / 2 for i in range(dof // 2))
    terms = (
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(sum(terms) + is_odd * math.erfc(math.sqrt(half_stat)), 1.0)


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
