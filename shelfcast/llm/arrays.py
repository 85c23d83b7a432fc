"""NumPy helpers for hashing and ragged arrays."""

import numpy as np


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the integer ranges defined by `starts` and `lengths` into (range index, value) arrays."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def equi_join_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Equi-join `keys` with `sorted_keys` and return the (left, right) indices of all matches."""
    match_starts = np.searchsorted(sorted_keys, keys)
    if not len(sorted_keys):
        return match_starts[:0], match_starts[:0]
    matched_indices = np.flatnonzero(
        sorted_keys.take(match_starts, mode="clip") == keys
    )
    range_indices, right_indices = expand_ranges(
        match_starts[matched_indices],
        np.searchsorted(sorted_keys, keys[matched_indices], "right")
        - match_starts[matched_indices],
    )
    return matched_indices[range_indices], right_indices
