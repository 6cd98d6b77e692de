"""URL filter tests. All sites are fictitious."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.llm.url_filter import MinedRule, MiningConfig, classify_urls, mine_rules
from starloom.llm.urls import ALLOW, BLOCK, SiteRule
from tests.support import make_df, rows


def make_labelled_df(spark, *examples):
    return make_df(spark, "url string, blocked boolean", *examples)


@pytest.mark.parametrize(
    "basket_tokens", [30, 10, 1], ids=["short", "short and long", "long"]
)
def test_mined_rules_match_brute_force_enumeration(spark, basket_tokens):
    rng, examples = Random(1), []
    for _ in range(600):
        words = rng.sample("free prize win news shop blog cart".split(), 3)
        is_spam = {"free", "prize"} <= set(words) or {"win", "shop", "cart"} <= set(
            words
        )
        words += rng.sample("abcdefgh", rng.choice([0, 7]))
        examples.append(
            (f"http://site.test/{'/'.join(words)}", is_spam != (rng.random() < 0.02))
        )
    baskets = [
        ({f"path:{word}" for word in url.split("/")[3:]}, is_blocked)
        for url, is_blocked in examples
    ]

    expected = {}
    blocked_count = sum(is_blocked for _, is_blocked in examples)
    for size in (1, 2, 3):
        for itemset in map(
            frozenset,
            combinations(set().union(*(basket for basket, _ in baskets)), size),
        ):
            labels = [is_blocked for basket, is_blocked in baskets if itemset <= basket]
            is_redundant = any(map(itemset.issuperset, expected))
            if sum(labels) >= max(5, 0.9 * len(labels)) and not is_redundant:
                expected[itemset] = (
                    sum(labels) / blocked_count,
                    sum(labels) / len(labels),
                )
    mined_rules = mine_rules(
        make_labelled_df(spark, *examples),
        MiningConfig(min_count=5, basket_tokens=basket_tokens),
    )
    assert {frozenset(rule.tokens): rule[1:] for rule in mined_rules} == expected
    assert len(expected) == 2

    unseen_urls = ["http://new.test/Prize-4-FREE", "http://free.test/prize"]
    classified_df = classify_urls(
        make_df(spark, "url string", *zip(unseen_urls)), mined_rules
    )
    assert rows(classified_df, "host", "verdict") == [
        ("free.test", ALLOW),
        ("new.test", BLOCK),
    ]


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    frequent_row = ("http://spam.test/" + "/".join(map(str, range(300))), True)
    other_rows = [(f"http://fine.test/{n}", False) for n in range(100)] + [
        (None, True),
        (frequent_row[0], None),
    ]
    mined_rules = mine_rules(make_labelled_df(spark, *[frequent_row] * 50, *other_rows))
    assert mined_rules[0].tokens == ("host:spam",)
    assert {rule.tokens for rule in mined_rules[1:]} == {
        (f"path:{n}",) for n in range(300)
    }


def test_finds_rule_among_many_tokens_with_higher_individual_confidence(spark):
    distractor_path = "/".join(map(str, range(20)))
    examples = [(f"http://a.test/{distractor_path}/free/prize", True)] * 10
    examples += [
        (f"http://a.test/{distractor_path}/{word}", False) for word in ("free", "prize")
    ] * 3
    examples += [("http://a.test/free", False), ("http://a.test/prize", False)] * 30
    assert mine_rules(make_labelled_df(spark, *examples)) == [
        (("path:free", "path:prize"), 1.0, 1.0)
    ]


def test_longest_site_rule_takes_precedence_over_mined_rules(spark):
    site_rules = [
        SiteRule(BLOCK, "a.test", "/x/"),
        SiteRule(ALLOW, "www.a.test", "/x/"),
    ]
    expected = {
        "HTTP://WWW.A.Test/x/bad?q#f": ("www.a.test", "/x/bad", "www.a.test/x/", ALLOW),
        "http://m.a.test/x/": ("m.a.test", "/x/", "a.test/x/", BLOCK),
        "http://aa.test/x/": ("aa.test", "/x/", None, ALLOW),
        "http://a.test/X/bad": ("a.test", "/X/bad", None, BLOCK),
        "http://É.test?to=http://a.test/x/": ("É.test", "", None, ALLOW),
        "a.test/x/bad": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = make_df(spark, "url string", *zip(expected), *zip(expected))
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "_site"], F.lit("mine"))
    )
    classified_df = classify_urls(pages_df, [MinedRule(("path:bad",))], site_rules)
    actual = rows(classified_df, "url", "_site", "host", "path", "rule", "verdict")
    assert len(actual) == 2 * len(expected)
    assert set(actual) == {(url, "mine", *result) for url, result in expected.items()}


def test_mines_no_rules_without_blocked_examples(spark):
    assert mine_rules(make_labelled_df(spark)) == []
    assert mine_rules(make_labelled_df(spark, ("http://a.test", False))) == []
    assert mine_rules(make_labelled_df(spark, (None, True), ("", True))) == []
    assert classify_urls(make_labelled_df(spark), []).isEmpty()
