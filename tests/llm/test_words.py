import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.arrays import HashIndex, mix64, factorize_hashes, window_hashes
from starloom.llm.batches import iter_slice_ranges
from starloom.llm.words import Words, split_normalized_words
from tests.llm.support import ascii_words


def decode_words(words):
    return [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaAb\0é \n\v\x1c\xa0", max_size=60), min_size=1))
def test_word_splitting_matches_reference_and_hashes_are_one_to_one(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in ascii_words(text)]
    assert decode_words(words) == expected
    assert words.counts.tolist() == [len(ascii_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 12))
def test_window_hashes_are_one_to_one(values, width):
    windows = [tuple(values[n : n + width]) for n in range(len(values) - width + 1)]
    hashes = window_hashes(mix64(np.array(values, np.int64)), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_factorize_distinguishes_hashes_differing_only_in_low_bits(values):
    codes, uniques = factorize_hashes(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values)) and uniques[codes].tolist() == values


def test_normalization_ignores_case_punctuation_and_unicode_form():
    words = split_normalized_words(pa.array(["“ÉCOLE”—ﬁne,\xa0日本 it’s"]))
    assert decode_words(words) == ["école", "fine", "日", "本", "it", "s"]


def test_hash_index_finds_only_indexed_keys():
    hashes = mix64(np.arange(5000))
    positions, slots = (index := HashIndex(hashes[::7])).find(hashes)
    assert (
        positions.tolist() == [*range(0, 5000, 7)]
        and (index.keys[slots] == hashes[positions]).all()
    )
    assert not len(HashIndex([]).find(hashes)[0])


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "a" * 25, "b" * 4, "c" * 4, ""])
    batches = [
        texts[row_slice].to_pylist() for row_slice in iter_slice_ranges(texts, 10)
    ]
    assert batches == [["", "a" * 25], ["b" * 4, "c" * 4], [""]]
