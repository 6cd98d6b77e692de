from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.components import connected_components
from starloom.llm.forest import LshForest
from starloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from starloom.llm.shingles import minhash_signatures, shingle_sets
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    ascii_words,
    documents,
    make_random_text,
    replace_random_words,
)
from tests.support import make_df, rows


def brute_force_groups(texts, width):
    shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(ascii_words, texts)
    ]
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_ids[n], n == group_ids[n])
        for n in range(len(texts))
    ]


def make_edge_case_corpus():
    """Build near-threshold clusters, a transitive chain, many texts sharing a passage, and very short texts."""
    base = make_random_text(1, 130)
    passage = make_random_text(2, 60)
    chain_words = make_random_text(3, 400).split()
    texts = [replace_random_words(base, 1 + n % 5, n) for n in range(200)]
    texts += [f"{passage} {make_random_text(100 + n, 4 + n % 22)}" for n in range(200)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        " ".join(make_random_text(4, 105).split()[start:][:94]) for start in (0, 11)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "ONE\ttwo",
        "Été",
        "été",
        *[base] * 70,
    ]
    Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "with_neighbours", [True, False], ids=["whole", "last step alone"]
)
def test_groups_match_brute_force_comparison(spark, monkeypatch, with_neighbours):
    if not with_neighbours:
        empty_df = make_df(spark, "low bigint, high bigint, tree int")
        monkeypatch.setattr(LshForest, "neighbours", lambda *_: empty_df)
        monkeypatch.setattr("starloom.llm.divided_regions._BLOCK_SHINGLES", 15_000)
    texts = make_edge_case_corpus()
    assert rows(group_near_duplicates(documents(spark, texts))) == brute_force_groups(
        texts, 5
    )


def test_dense_region_yields_bounded_candidates_and_stays_connected(spark):
    forest = LshForest()
    base = make_random_text(1, 200)
    shingles = shingle_sets(
        pa.array([replace_random_words(base, 1, n) for n in range(600)]), 5
    )
    signatures = enumerate(minhash_signatures(shingles, forest.signature_length))
    signatures_df = make_df(spark, "doc_id bigint, signature binary", *signatures)
    pairs_df = forest.neighbours(
        signatures_df.join(forest.shared_regions(signatures_df), "doc_id")
    )
    assert pairs_df.count() < 600 * forest.trees * (forest.leaf_size - 1)
    assert rows(connected_components(pairs_df.drop("tree"))) == [
        (n, 0) for n in range(1, 600)
    ]


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [
        " ".join(make_random_text(n, 104).split()[start:][:94])
        for n in range(500)
        for start in (0, 10)
    ]
    signatures = b"".join(minhash_signatures(shingle_sets(pa.array(texts), 5), 96))
    values = np.frombuffer(signatures, "<u2").reshape(500, 2, 24, 4)
    collisions = values[:, 0] == values[:, 1]
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    shared_regions = collisions.all(axis=2).sum(axis=1)
    assert shared_regions.min() > 0
    assert shared_regions.var() == pytest.approx(24 * 0.8**4 * (1 - 0.8**4), rel=0.2)


def test_connected_components_are_merged_across_tasks(spark):
    ids = Random(1).sample(range(-500, 500), 60)
    edges_df = make_df(
        spark, "a bigint, b bigint", *zip(ids, ids[1:]), (900, 901), (902, 902)
    )
    expected = sorted([*((n, min(ids)) for n in ids if n != min(ids)), (901, 900)])
    assert rows(connected_components(edges_df, links_per_task=20)) == expected


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = make_random_text(1, 250_000)
    short_text = make_random_text(2, 30)
    retained_rows = [
        (-5, long_text),
        (1, short_text),
        (3, None),
        (4, None),
        (5, ""),
        (None, short_text),
        (None, short_text),
    ]
    duplicate_rows = [
        (1, short_text),
        (2, short_text.upper()),
        (2**62, replace_random_words(long_text, 2000, 0)),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + retained_rows, clashing=True)
    )
    assert rows(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in retained_rows
    ]


def test_empty_input_and_invalid_config(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=30)
