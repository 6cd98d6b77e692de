import os
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.bins import best_fit_decreasing, bin_count_lower_bound
from starloom.llm.packing import assemble_sequences, pack_pieces
from starloom.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.support import documents, make_random_text
from tests.support import make_df, rows

EDGE_CASE_FRAGMENTS = [
    *"aJs'’.,<=1é̸̌İΣ日ำ \n\xa0\x1c\x85\0😀",
    "'re",
    "word",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map(
    "".join
)


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_encoders(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, new_loads)
        for new_loads in candidates
        if max(new_loads) <= capacity
    )


def get_validated_sequences(packed_df, capacity):
    """Return piece lengths by sequence, asserting that pieces are contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df.fillna(0), "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id]) <= capacity - length
        sequences[sequence_id].append(length)
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=3))
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder, tokenizer = both_encoders(name)
    actual = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=7), st.integers(20, 23))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    items = np.array(lengths, np.int64)
    bins, _ = best_fit_decreasing(items, capacity)
    assert (
        bin_count_lower_bound(items, capacity)
        <= brute_force_min_bins(lengths, capacity)
        <= len(set(bins))
    )


@pytest.mark.parametrize(
    "lengths, needed", [([34] * 10, 5), ([51] * 4, 4), ([85] * 6 + [16] * 5, 7)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, needed):
    assert (
        sum(lengths) <= 100 * (needed - 1)
        and bin_count_lower_bound(np.array(lengths), 100) == needed
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, make_random_text(1, 30_000)),
    ]
    texts += [(6, "Twice."), (6, "Twice."), (None, "No id.")]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts, True), tokenizer_file(), 64, 0), 64
    )
    get_validated_sequences(packed_df, 64)
    sequences = rows(assemble_sequences(packed_df), "sequence_id", "ids")
    ids_by_sequence = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in sequences
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            ids_by_sequence[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, text in texts
        for ids in [[*both_encoders("word_bpe_49k.json")[1].encode(text or "").ids, 0]]
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_exchanges_reduce_sequence_count_and_preserve_optimal_partitions(spark):
    rng = Random(1)
    pieces_df = make_df(
        spark, "n int, length int", *[(n, rng.randint(20, 55)) for n in range(1500)]
    )
    before_df, after_df = (
        pack_pieces(pieces_df, 100, 50, exchanges) for exchanges in (0, 2)
    )
    assert rows(after_df, "n", "length") == rows(pieces_df)
    assert len(get_validated_sequences(after_df, 100)) < len(
        get_validated_sequences(before_df, 100)
    )

    optimal_rows = set(
        rows(before_df.where("partition_sequences = partition_lower_bound"))
    )
    assert optimal_rows and optimal_rows < set(rows(after_df))
    for _, partition_pdf in after_df.toPandas().groupby("partition"):
        assert set(partition_pdf.partition_sequences) == {
            partition_pdf.sequence_id.nunique()
        }
        assert set(partition_pdf.partition_lower_bound) == {
            bin_count_lower_bound(partition_pdf.length.to_numpy(), 100)
        }


def test_edge_case_lengths_conflicting_columns_and_empty_input(spark):
    edge_case_rows = [(None, "x", 1), (5, "x", 2), (5, "x", 2)]
    pieces_df = make_df(spark, "length int, offset string, _item int", *edge_case_rows)
    packed_df = pack_pieces(pieces_df, 10)
    assert rows(packed_df, "offset", "_item") == [
        *zip(accumulate([0, 5, 5]), [2, 2, 1])
    ]
    with pytest.raises(ValueError, match="2 pieces have a length outside"):
        pack_pieces(pieces_df, 4)
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), tokenizer_file(), 8, 0), 8
    ).isEmpty()
