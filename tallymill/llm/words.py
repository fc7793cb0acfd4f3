"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word, in order, and the index of its source text.

    Texts are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return hashes[encoded.indices.to_numpy()[is_non_empty]], text_indices[is_non_empty]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words, as sorted hashes.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    hashes, text_indices = hash_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad between texts so a short text's shingle does not extend into the next text.
    padded_hashes = np.zeros(len(hashes) + shingle_size * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(hashes)) + shingle_size * text_indices] = hashes
    shingles = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingles = (
            shingles * _GOLDEN_GAMMA + padded_hashes[offset : offset - shingle_size]
        )
    shingles = mix64(shingles)
    starts = np.cumsum(word_counts + shingle_size) - word_counts - shingle_size
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
