"""Tests that vectorized word splitting and hashing match word-by-word processing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import words
from tests.llm.corpus import words_of

TEXTS = st.lists(st.text("ab\0é😀 \t\n\v\x1c\xa0", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = words.split_words(pa.array(["not in the slice", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    hashes = words.hash_words(tokenized).tolist()
    assert np.diff(tokenized.offsets).tolist() == [
        len(words_of(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    assert words.join_words(tokenized).to_pylist() == [
        " ".join(words_of(text)) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2), max_size=200), st.integers(1, 21))
def test_window_hashes_match_iff_windows_are_equal(symbols, width):
    hashes = words.hash_windows(
        words.mix64(np.array(symbols, np.uint64)), width
    ).tolist()
    pairs = {
        (tuple(symbols[start : start + width]), hashes[start])
        for start in range(len(symbols) - width + 1)
    }
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_window_hash_is_independent_of_position():
    hashes = words.hash_windows(np.tile(np.arange(1, 8, dtype=np.uint64), 20_000), 20)
    assert (hashes[7:-20] == hashes[:-27]).all()


def test_slices_preserve_text_boundaries_and_order():
    texts = ["", "a" * 3 * words.SLICE_BYTES, "b", *["c" * 300_000] * 9, ""]
    slices = list(words.iter_text_slices([pa.array(texts), pa.array([], pa.string())]))
    assert (
        len(slices) > 2
        and [text for text_slice in slices for text in text_slice.to_pylist()] == texts
    )
