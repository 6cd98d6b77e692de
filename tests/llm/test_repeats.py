import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.llm.repeats import Units, remove_duplicate_spans
from tests.llm.support import CONFLICTING_COLUMNS, documents, make_random_text
from tests.support import make_df, rows

SETTINGS = {
    "lines and passages": Units("line", 3, 8),
    "short lines, shorter passages": Units("line", 20, 8),
    "odd passage length": Units("line", 1, 5),
    "paragraphs alone": Units("paragraph", 2, None),
}


def reference_lines(text, units):
    parts = re.split(r"\n" if units.kind == "line" else r"\n\s*\n", text)
    return [tuple(part.lower().split()) for part in parts]


def reference_remaining_words(texts, units):
    doc_frequency = Counter(
        line for text in texts for line in set(reference_lines(text, units))
    )
    seen, remaining_words = set(), []
    for text in texts:
        words, candidates, pos = text.split(), [], 0
        for line in reference_lines(text, units):
            if len(line) * max(doc_frequency[line] - 1, 1) >= units.min_words:
                candidates.append(("line", pos, len(line)))
            pos += len(line)
        if width := units.passage_words:
            candidates += [
                ("passage", pos, width) for pos in range(len(words) - width + 1)
            ]
        removed_positions = set()
        for kind, pos, size in candidates:
            dedup_key = (kind, " ".join(words[pos : pos + size]).lower())
            removed_positions.update(
                range(pos, pos + size) if dedup_key in seen else ()
            )
            seen.add(dedup_key)
        remaining_words.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return remaining_words


@pytest.mark.parametrize("units", SETTINGS.values(), ids=SETTINGS)
def test_removes_only_later_occurrences_and_reports_spans(spark, units):
    rng = Random(2)
    phrases = [
        make_random_text(seed, 1 + seed % 12).replace("w", "é") for seed in range(25)
    ] + ["ha ha ha ha"]

    def make_fragment():
        words = rng.choice([*phrases, make_random_text(rng.random(), 4)])
        words = rng.choice([str, str.upper])(words)
        return words + rng.choice([" ", " ", "\t", "\n", "\n \n"])

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(0, 8))) for _ in range(150)
    ]
    shuffled_rows = rng.sample([*enumerate(texts)], len(texts))
    result = rows(remove_duplicate_spans(documents(spark, shuffled_rows), units))
    assert [text.split() for _, text, _ in result] == reference_remaining_words(
        texts, units
    )
    for original, (_, text, spans) in zip(texts, result):
        removed_positions = {pos for start, end in spans for pos in range(start, end)}
        assert text == "".join(
            char for pos, char in enumerate(original) if pos not in removed_positions
        )


def test_removes_mid_line_passage_and_keeps_short_duplicates(spark):
    passage = make_random_text(1, 50)
    line = make_random_text(2, 20)
    short_passage = make_random_text(3, 49)
    first = f"Contents\na {passage} b\n{line}\nc {short_passage} d"
    second = f"Contents\ne {passage} f\n{line}\ng {short_passage} h"
    result = rows(
        remove_duplicate_spans(documents(spark, [first, second])), "doc_id", "text"
    )
    assert result == [(0, first), (1, f"Contents\ne f\ng {short_passage} h")]


@pytest.mark.parametrize("batch_rows", [1, 3, 1000])
def test_removes_short_line_at_document_frequency_threshold(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    footer = make_random_text("footer", 5)
    rare_line = make_random_text("rare", 5)
    bodies = [f"own{n}" + f"\n{rare_line}" * 2 * (n < 4) for n in range(5)]
    # Repeats within a text and duplicate rows of a document do not increase document frequency.
    ids = [3, 0, 1, 2, 3, 4, 0]
    docs = documents(
        spark, [(n, f"{footer}\n{bodies[n]}\n{footer}") for n in ids]
    ).coalesce(1)
    expected = [(n, bodies[n] if n else f"{footer}\n{bodies[n]}") for n in sorted(ids)]
    assert rows(remove_duplicate_spans(docs), "doc_id", "text") == expected


def test_keeps_lowest_rank_occurrence_and_breaks_ties_by_id(spark):
    ages_df = make_df(
        spark, "doc_id int, age int", (0, None), (1, 7), (2, 9), (2, 3), (3, 3)
    )
    docs = ages_df.withColumn("text", F.lit(make_random_text(1, 60)))
    deduplicated_df = remove_duplicate_spans(docs, rank=docs.age)
    assert rows(deduplicated_df.filter("text != ''"), "doc_id", "age") == [(2, 3)]


def test_span_removal_handles_edge_case_rows(spark):
    passage = make_random_text(1, 60)
    long_text = make_random_text(2, 250_000)
    unchanged_rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, passage),
        (3, passage),
        (None, passage),
    ]
    expected_text_by_row = {
        (4, f"{long_text} {passage}"): long_text,
        (5, f"{passage} end"): "end",
        (5, "other"): "other",
    }
    deduplicated_df = remove_duplicate_spans(
        documents(spark, [*unchanged_rows, *expected_text_by_row], clashing=True)
    )
    trimmed_rows = [
        (doc_id, text) for (doc_id, _), text in expected_text_by_row.items()
    ]
    expected = [*unchanged_rows[:-1], *trimmed_rows, unchanged_rows[-1]]
    assert rows(deduplicated_df.drop("removed_spans")) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
    assert rows(remove_duplicate_spans(documents(spark, [(None, None)]))) == [
        (None, None, [])
    ]


def test_removes_spans_per_text_when_many_texts_share_an_id(spark):
    passage = make_random_text("shared", 60)
    unique_texts = [
        f"{make_random_text(n, n % 9)} own{n}".strip() for n in range(20_000)
    ]
    docs = documents(
        spark, [(0, passage), *((1, f"{text} {passage}") for text in unique_texts)]
    )
    expected = [(0, passage), *((1, text) for text in sorted(unique_texts))]
    assert (
        sorted(remove_duplicate_spans(docs).select("doc_id", "text").collect())
        == expected
    )
