"""HyperMinHash sketches (Yu and Weber, 2017): MinHash minima in a floating-point encoding.

The top bits of a hash select its bucket. Each bucket's 16-bit register stores only the leading-zero
count of the minimum hash and the ten bits after its leading one. Zero marks an empty bucket.
"""

from collections.abc import Sequence

import numpy as np

from tallymill.llm.words import mix64

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Constant from the paper. Dividing it by the number of possible mantissas gives the probability
# of a register collision between two unrelated sets of equal size.
_COLLISION_RATE = 0.169919487159739

_EXACT_BITS = 53
_BUCKET_SHIFT = np.uint64(64 - BUCKET_BITS)
_BUCKET_NUMBERS = np.arange(BUCKETS, dtype=np.uint64)
_BUCKET_STARTS = _BUCKET_NUMBERS << _BUCKET_SHIFT
# Fixed pseudorandom order in which each empty bucket probes the others for a non-empty register.
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, -1).argsort()
)


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each set of sorted 64-bit hashes."""
    minima = np.tile(~_BUCKET_STARTS, (len(hash_sets), 1))
    for row, hashes in enumerate(hash_sets):
        if len(hashes):
            minima[row] = hashes.take(hashes.searchsorted(_BUCKET_STARTS), mode="clip")
    remaining_bits = (minima << np.uint64(BUCKET_BITS)) >> np.uint64(64 - _EXACT_BITS)
    fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
    leading_zeros = _EXACT_BITS - exponent
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int32) % (1 << MANTISSA_BITS)
    registers = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return np.where(minima >> _BUCKET_SHIFT == _BUCKET_NUMBERS, registers, 0).astype(
        np.uint16
    )


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that stays within `max_miss_rate` at this similarity."""
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        w for w in widths if (1 - similarity**w) ** (BUCKETS // w) <= max_miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each sketch into one LSH key per `width` registers. Similar sets likely share a key."""
    n_bands = BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(
        len(registers), n_bands, width
    )
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for i in range(width):
        keys = mix64(keys + bands[:, :, i])
    return keys.view(np.int64)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one non-empty set and several others.

    Return the estimates and the number of buckets each is based on. Short registers can collide by
    chance, so the expected number of collisions is subtracted.
    """
    n_buckets = np.count_nonzero(registers | other_registers, axis=1)
    n_matches = np.count_nonzero(
        (registers == other_registers) & (registers != 0), axis=1
    )
    ratio = other_sizes / size
    expected_collisions = (
        n_buckets
        * _COLLISION_RATE
        / (1 << MANTISSA_BITS)
        * 4
        * ratio
        / (1 + ratio) ** 2
    )
    return (n_matches - expected_collisions) / (
        n_buckets - expected_collisions
    ), n_buckets


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones, so that short texts do not match on empty buckets."""
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for attempt in range(BUCKETS):
        probed = registers[rows, _DENSIFICATION_ORDER[buckets, attempt]]
        densified[rows, buckets] = probed
        rows = rows[probed == 0]
        buckets = buckets[probed == 0]
    return densified
