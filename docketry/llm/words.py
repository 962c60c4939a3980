"""Vectorized word tokenization and hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of word bytes: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_BLANK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Bytes of text processed at a time, sized to keep the intermediate arrays CPU cache-friendly.
SLICE_BYTES = 1 << 20

_WINDOW_BATCH_SIZE = 1 << 15

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_groups(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum consecutive groups along the first axis. Empty groups sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield each batch in order as slices of about ``SLICE_BYTES``, without splitting any text."""
    for texts in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
        for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
            yield texts[start:end]


def concat_with_delimiters(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in the delimiters and return the concatenated bytes and the offsets of the wrapped texts."""
    before, after, separator = (
        pa.scalar(delimiter, pa.large_binary()) for delimiter in (before, after, b"")
    )
    delimited = pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()), after, separator
    )
    offsets = sizes_to_offsets(pc.binary_length(delimited).to_numpy())
    return delimited.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def sliding_uint64(data: bytes, byte_order: str) -> np.ndarray:
    """Read the eight bytes starting at each offset as a uint64, zero-padding past the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=1)


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, word_bytes: bytes = NON_BLANK) -> TokenizedTexts:
    """Tokenize texts into maximal runs of word bytes. Texts must not be null."""
    data, text_offsets = concat_with_delimiters(texts, after=b" ")
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_words(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    chunks = sliding_uint64(words.data, "<")
    lengths = words.ends - words.starts
    hashes = mix64(chunks[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_word_indices = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_word_indices] - 1) // 8
    offsets = sizes_to_offsets(n_tail_chunks)
    word_indices = np.repeat(long_word_indices, n_tail_chunks)
    byte_offsets = 8 * (
        np.arange(len(word_indices)) - np.repeat(offsets[:-1], n_tail_chunks) + 1
    )
    tail_chunks = (
        chunks[words.starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    hashes[long_word_indices] += sum_groups(
        mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64)), offsets, np.uint64
    )
    return mix64(hashes + lengths.view(np.uint64))


def join_words(words: TokenizedTexts, mask: np.ndarray | None = None) -> pa.Array:
    """Join each text's words with single spaces, keeping only those selected by ``mask`` if given."""
    if mask is None:
        mask = np.ones(len(words.starts), bool)
    boundaries = np.append(
        np.stack([words.starts, words.ends], axis=1), len(words.data)
    )
    words_and_gaps = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(words.data)
    )
    offsets = sizes_to_offsets(sum_groups(mask, words.offsets))
    word_lists = pa.LargeListArray.from_arrays(
        offsets, words_and_gaps.take(2 * np.flatnonzero(mask))
    )
    return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string())).cast(
        pa.string()
    )


def hash_windows(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the sliding window of ``width`` word hashes starting at each position, zero-padding past the end."""
    multiplier = mix64(np.array([seed + 1], np.uint64))[0] | 1

    def combine_hashes(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
        combined = left * multiplier
        combined ^= combined >> 32
        combined[:-offset] += right[offset:]
        return combined

    def hash_batch(batch: np.ndarray) -> np.ndarray:
        windows, current_width = batch, 1
        for bit in f"{width:b}"[1:]:
            windows = combine_hashes(windows, windows, current_width)
            current_width = 2 * current_width
            if bit == "1":
                windows = combine_hashes(windows, batch, current_width)
                current_width = current_width + 1
        return mix64(windows)

    result = np.empty_like(hashes)
    step = max(_WINDOW_BATCH_SIZE, width)
    for start in range(0, len(hashes), step):
        result[start : start + step] = hash_batch(
            hashes[start : start + step + width - 1]
        )[:step]
    return result


def window_start_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words that start a full window of ``width`` words within their text."""
    sizes = np.diff(offsets)
    n_incomplete = np.minimum(sizes, width - 1)
    return np.tile([True, False], len(sizes)).repeat(
        np.column_stack([sizes - n_incomplete, n_incomplete]).ravel()
    )
