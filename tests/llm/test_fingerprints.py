from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.fingerprints import (
    build_tree,
    compare,
    compare_trees,
    compare_versions,
    merkle_tree,
    root_digest,
)
from tests.llm.support import documents, make_random_text
from tests.support import rows

TEXTS = st.text("aé.! \n", max_size=8)
SENTENCES = st.lists(
    st.sampled_from(["One. ", "Zwölf! ", "Three?\n", "Four.\n\n", "五。"])
)


def compare_texts(before, after):
    return compare(build_tree(before), build_tree(after))


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS, TEXTS)
def test_root_digests_match_iff_texts_are_equal(left, right):
    assert (build_tree(left)[:16] == build_tree(right)[:16]) == (left == right)
    assert 0 <= compare_texts(left, right)[0] == compare_texts(right, left)[0] <= 1


@settings(deadline=None, database=None)
@given(SENTENCES, SENTENCES)
def test_edit_spans_cover_sentences_missing_from_original(before, after):
    text = "".join(after)
    _, edits = compare_texts("".join(before), text)
    added = [sentence for sentence in after if sentence not in before]
    assert "".join(text[start:end] for start, end in edits) == "".join(added)


def test_locates_edit_and_insertion_in_long_text():
    paragraphs = [
        f"{make_random_text(n, 8)}. {make_random_text(-n - 1000, 8)}.\n"
        for n in range(300)
    ]
    changed = [*paragraphs[:7], "Inserted.\n", *paragraphs[7:]]
    changed[200] = changed[200].replace(". ", ". Édited ")
    text = "".join(changed)
    similarity, edits = compare_texts("".join(paragraphs), text)
    assert [text[start:end] for start, end in edits] == [
        "Inserted.\n",
        changed[200].split(". ")[1],
    ]
    assert 0.99 < similarity < 1


def test_compare_versions_matches_direct_tree_comparison(spark):
    texts = ["A. B. ", "A. C. ", None]
    (actual,) = spark.range(1).select(compare_versions(*map(F.lit, texts))).first()
    assert actual == [
        (build_tree(t or "")[:16].hex(), *compare_texts(texts[0], t or ""))
        for t in texts
    ]


def test_handles_null_empty_long_and_duplicate_texts(spark):
    long_text = make_random_text(1, 250_000)
    docs = documents(
        spark,
        [None, "", long_text, f"{long_text}!", (4, "A. "), (4, "A. ")],
        clashing=True,
    )
    trees = docs.select("doc_id", merkle_tree().alias("tree"))
    roots = [root for _, root in rows(trees.select("doc_id", root_digest("tree")))]
    assert roots[0] == roots[1] and roots[4] == roots[5] and len(set(roots)) == 4

    other_tree = F.when(F.col("doc_id") > 0, F.lit(build_tree("A. B. ")))
    actual = rows(trees.select("doc_id", compare_trees("tree", other_tree)))
    assert [actual[n][1] for n in (0, 1, 4)] == [
        None,
        (0.0, [(0, 6)]),
        (2 / 3, [(3, 6)]),
    ]
    assert documents(spark, []).select(merkle_tree()).isEmpty()
