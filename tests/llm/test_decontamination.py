from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    mark_contamination,
    myers_search,
)
from starloom.llm.queries import benchmark_contamination
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_random_text,
    replace_random_words,
)
from tests.support import make_df, rows


def benchmark(spark, *items):
    return make_df(spark, "item_id bigint, text string", *items)


def reference_closest_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), -1)
    for end, symbol in enumerate(text):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_myers_search_matches_dynamic_programming_reference(pattern, text):
    assert myers_search(pattern, text) == reference_closest_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400], ids=["one block", "several"])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = Random(3)
    items = [
        make_random_text(n, size, vocabulary=6).split()
        for n, size in enumerate([5, 9, 14, 30, 80])
    ]
    texts = []
    for i in range(120):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(words) // 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        texts.append(
            [*make_random_text(i + 9, i % 20, 6).split(), *words, *["w1"] * (i % 3)]
        )

    expected = [
        (doc_id, item_id, edits, len(item), end)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for edits, end in [reference_closest_match(item, text)]
        if edits <= len(item) // 5
        or any(
            reference_closest_match(item[n : n + 13], text)[0] <= 2
            for n in range(len(item) - 12)
        )
    ]
    benchmark_df = benchmark(spark, *enumerate(map(" ".join, items)))
    docs = documents(spark, map(" ".join, texts))
    assert (
        rows(
            find_contamination(docs, benchmark_df, MatchConfig(block_bytes=block_bytes))
        )
        == expected
    )
    marked = mark_contamination(
        docs, benchmark_df, MatchConfig(block_bytes=block_bytes)
    )
    assert rows(marked.selectExpr("doc_id", "inline(matches)")) == expected
    assert 40 < len({match[0] for match in expected}) < len(texts)


def test_finds_partial_matches_and_counts_missing_words_as_edits(spark):
    item = [f"item{n}" for n in range(50)]
    excerpts = [item[n : n + 13] for n in range(38)]
    excerpts += [item[5:35], [*item[:3], "x", *item[4:7], "x", *item[8:13]]]
    non_matches = [item[20:30], [*item[:3], "x", "x", *item[5:7], "x", *item[8:13]]]
    docs = documents(
        spark, [" ".join(["a", *words, "b"]) for words in excerpts + non_matches]
    )
    matches = find_contamination(docs, benchmark(spark, (1, " ".join(item))))
    assert rows(matches, "doc_id", "edits") == [*enumerate([37] * 38 + [20, 39])]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = make_random_text(1, 20)
    prefix = item.split(" w", 10)[:-1]
    suffix = "w" + item.split(" w", 10)[-1]
    contaminated = [
        (1, f"{make_random_text(2, 250_000)} {replace_random_words(item, 4, 0)}"),
        *[(2, item.upper().replace(" ", ",\n"))] * 2,
        (None, item),
    ]
    clean = [
        (3, None),
        (4, ""),
        (5, " w".join(prefix)),
        (6, suffix),
        (7, "too short"),
        (None, "x"),
    ]
    items = benchmark(
        spark, (None, item), (None, item), (1, None), (2, ""), (3, "too short")
    )
    docs = documents(spark, contaminated + clean, clashing=True)
    matches = rows(find_contamination(docs, items), "doc_id", "item_id", "edits")
    assert matches == [(1, None, 4), (2, None, 0), (2, None, 0), (None, None, 0)]
    assert rows(drop_contaminated(docs, items)) == [
        (*row, *CONFLICTING_COLUMNS) for row in clean
    ]
    assert drop_contaminated(docs, items, MatchConfig(block_bytes=150)).count() == len(
        clean
    )


def test_report_scores_rows_with_null_or_duplicate_ids_independently(spark, tmp_path):
    item = make_random_text(1, 20)
    docs = documents(
        spark, [(1, item), (1, item), (1, "clean"), (2, None), (None, item)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark(spark, (7, item)).write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = (False, 0, 0.0)
    contaminated = (True, 1, 1.0)
    expected = [
        (1, *clean),
        (1, *contaminated),
        (1, *contaminated),
        (2, *clean),
        (None, *contaminated),
    ]
    assert rows(benchmark_contamination(spark, str(tmp_path))) == expected


def test_empty_documents_or_benchmark_yield_no_matches(spark):
    docs = documents(spark, [make_random_text(1, 9)])
    items = benchmark(spark, (1, make_random_text(1, 9)))
    assert find_contamination(documents(spark, []), items).isEmpty()
    assert rows(drop_contaminated(docs, benchmark(spark))) == rows(docs)
