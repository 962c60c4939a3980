"""Vectorized operations to build the shingle (word n-gram) sets of a batch of texts and count their overlaps."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.words import (
    hash_windows,
    hash_words,
    sizes_to_offsets,
    split_words,
    sum_groups,
    window_start_mask,
)

_SHINGLES_PER_PRODUCT = 1024


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's lowercased word n-grams, and the offsets of the sets.

    A text with fewer than ``width`` words, including an empty text, produces one shingle.
    """
    words = split_words(pc.utf8_lower(texts))
    sizes = np.diff(words.offsets)
    padded_offsets = sizes_to_offsets(np.maximum(sizes, width))
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[
        np.arange(len(words.starts))
        + np.repeat((padded_offsets - words.offsets)[:-1], sizes)
    ] = hash_words(words)

    shingles = hash_windows(hashes, width)[window_start_mask(padded_offsets, width)]
    offsets = sizes_to_offsets(np.diff(padded_offsets) - width + 1)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = shingles != np.roll(shingles, 1)
    distinct_mask[offsets[:-1]] = True
    return shingles[distinct_mask], sizes_to_offsets(sum_groups(distinct_mask, offsets))


def count_overlaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a matrix with the intersection size of each pair of different shingle sets.

    Shared shingles form the columns of a binary incidence matrix, ordered by the first set that contains them. The
    matrix is multiplied by its transpose one block of columns at a time, using only the sets present in that block.
    """
    n_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))[order]
    sorted_shingles = shingles[order]
    run_starts = np.flatnonzero(
        np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
    )
    doc_freqs = np.diff(run_starts, append=len(sorted_shingles))
    shared = np.flatnonzero(doc_freqs > 1)
    shared = shared[np.argsort(set_ids[run_starts[shared]])]

    overlaps = np.zeros((n_sets, n_sets))
    for start in range(0, len(shared), _SHINGLES_PER_PRODUCT):
        block = shared[start : start + _SHINGLES_PER_PRODUCT]
        columns = np.repeat(np.arange(len(block)), doc_freqs[block])
        entries = (run_starts[block] - sizes_to_offsets(doc_freqs[block])[:-1])[
            columns
        ] + np.arange(len(columns))
        block_set_ids, rows = np.unique(set_ids[entries], return_inverse=True)
        matrix = np.zeros((len(block_set_ids), len(block)), np.float32)
        matrix[rows, columns] = 1
        overlaps[np.ix_(block_set_ids, block_set_ids)] += matrix @ matrix.T
    return overlaps
