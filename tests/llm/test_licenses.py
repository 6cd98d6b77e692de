import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.license_texts import NOTICES, TEMPLATES, Template
from starloom.llm.licenses import Chaining, LicenseScanner, scan_licenses
from starloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import documents, make_random_text
from tests.support import rows

NOTICE = dict(NOTICES)


def findings(text, templates=TEMPLATES):
    ((_, matches),) = LicenseScanner(templates, Chaining()).scan(pa.array([text]))
    return matches


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1), st.text("abc", max_size=25))
def test_suffix_automaton_matches_brute_force_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    expected_lengths = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in sequence for sequence in sequences)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.matching_statistics(text)
    ] == expected_lengths

    expected_matches = {
        (sequence_id, start, sequence_start): size
        for sequence_id, sequence in enumerate(sequences)
        for start in range(len(text))
        for sequence_start in range(len(sequence))
        if not (
            start and sequence_start and text[start - 1] == sequence[sequence_start - 1]
        )
        for size in range(2, len(text) - start + 1)
        if sequence[sequence_start:].startswith(text[start : start + size])
    }
    assert automaton.maximal_matches(text, 2) == expected_matches


def test_detects_edited_notice_in_comments_without_license_name():
    edited = (
        NOTICE["mit"]
        .replace("any person", "any Example Corp customer")
        .replace("merge, ", "")
    )
    commented = "\n".join(f" * {line}" for line in edited.upper().splitlines())
    (finding,) = findings(f"int x; /* {commented} */")
    start, end, _, template_start, template_end, matched_words, coverage, label = (
        finding
    )
    assert (label, start, template_start, matched_words) == (
        "mit",
        2,
        0,
        template_end - 2,
    )
    assert end - start == template_end + 1 and coverage == matched_words / template_end


def test_reports_only_best_match_among_similar_notices():
    for label, text in NOTICES:
        assert [finding[-2:] for finding in findings(f"{text} {text}", NOTICES)] == [
            (1.0, label)
        ] * 2


def test_ignores_distant_or_reordered_fragments():
    words = make_random_text(1, 40).split()
    templates = [Template("made-up", " ".join(words))]
    parts = " ".join(words[:20]), " ".join(words[20:])
    assert findings(f"{parts[0]} {make_random_text(2, 25)} {parts[1]}", templates)[0][
        :2
    ] == (0, 65)
    assert not findings(f"{parts[0]} {make_random_text(2, 26)} {parts[1]}", templates)
    assert not findings(f"{parts[1]} {parts[0]}", templates)


def test_scan_handles_edge_case_rows(spark):
    duplicate_row = (5, "MIT-License, mit\nLICENSE; mit licenses")
    long_text = f"{make_random_text(1, 250_000)} CC BY-NC"
    texts = [
        None,
        "",
        "ends in MIT",
        "License first",
        long_text,
        duplicate_row,
        duplicate_row,
    ]

    def collect_scan_results(docs):
        scan_df = docs.select("doc_id", scan_licenses().alias("scan"))
        return rows(
            scan_df,
            "doc_id",
            "scan.n_words",
            "scan.findings.label",
            "scan.findings.start",
        )

    assert collect_scan_results(documents(spark, texts, clashing=True).coalesce(1)) == [
        *[(doc_id, n_words, [], []) for doc_id, n_words in enumerate([0, 0, 3, 2])],
        (4, 250_003, ["cc-by-nc"], [250_000]),
        *[(5, 6, ["mit", "mit"], [0, 2])] * 2,
    ]
    assert collect_scan_results(documents(spark, [])) == []
