"""URL filtering with association rules mined from labelled URLs.

FP-growth finds the frequent token itemsets among blocked URLs. Each is then counted across all
labelled URLs, and high-confidence itemsets become rules unless a subset is already a rule. Matching
uses an inverted index, so a URL is only checked against rules that share a token with it.

FP-growth enumerates every subset of a frequent URL's tokens, which is too expensive for long URLs.
These are mined separately, level by level. Any globally frequent itemset is frequent among either
the short or the long URLs (Savasere, Omiecinski and Navathe, 1995), so no rule is lost.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import unique_column_name
from starloom.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    longest_matching_rule,
    url_host,
    url_path,
    url_tokens,
)
from starloom.scratch import materialize

_RULES_SCHEMA = (
    "array<struct<tokens: array<string>, support: double, confidence: double>>"
)
_RULE_TYPE = pa.struct(
    {
        "tokens": pa.list_(pa.string()),
        "support": pa.float64(),
        "confidence": pa.float64(),
    }
)

_Tokens = tuple[str, ...]
_Counts = dict[_Tokens, tuple[int, int]]


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has at most `rule_tokens` tokens. It must match at least a `min_support` fraction of the
    blocked URLs and at least `min_count` of them, and at least `min_confidence` of the labelled
    URLs it matches must be blocked. A URL is long if it has more than `basket_tokens` frequent
    tokens that are not rules themselves; this affects performance only. Only frequent itemsets are
    collected: at most the itemset count of an average short or long URL, divided by the support.
    """

    min_support: float = 0.005
    min_count: int = 2
    min_confidence: float = 0.9
    rule_tokens: int = 3
    basket_tokens: int = 10


class MinedRule(NamedTuple):
    """A rule that blocks URLs containing all of `tokens`, which are ordered rarest first."""

    tokens: tuple[str, ...]
    support: float = 0.0
    confidence: float = 0.0


def mine_rules(
    labelled: DataFrame, config: MiningConfig = MiningConfig()
) -> list[MinedRule]:
    """Mine rules from all rows of `url` and boolean `blocked`, sorted by descending confidence.

    Rows with a null label are ignored, a null URL has no tokens, and rows are not deduplicated.
    Returns no rules if there are no blocked rows, such as with empty input.
    """
    valid_df = labelled.filter(F.col("blocked").isNotNull())
    baskets = materialize(valid_df.select(url_tokens("url").alias("tokens"), "blocked"))
    total_blocked = baskets.filter("blocked").count()
    min_count = max(config.min_count, math.ceil(config.min_support * total_blocked), 1)
    if total_blocked < min_count:
        return []

    token_counts = _find_frequent_itemsets(
        baskets, F.explode(F.transform("tokens", lambda t: F.array(t))), min_count
    )
    sort_keys = {
        token: (matches, token) for (token,), (_, matches) in token_counts.items()
    }
    rules, low_confidence = _split_by_confidence(token_counts, total_blocked, config)
    candidates = _CandidateItemsets(
        baskets,
        [token for (token,) in low_confidence],
        min_count / total_blocked,
        config,
    )
    for size in range(2, config.rule_tokens + 1):
        itemsets = candidates.extending(low_confidence, size)
        if not itemsets:
            break
        candidate_rules = [
            MinedRule(tuple(sorted(tokens, key=sort_keys.get))) for tokens in itemsets
        ]
        matched = F.explode(matching_rules(F.col("tokens"), candidate_rules)["tokens"])
        new_rules, low_confidence = _split_by_confidence(
            _find_frequent_itemsets(baskets, matched, min_count), total_blocked, config
        )
        rules += new_rules
    return sorted(
        rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def matching_rules(tokens: Column, rules: Sequence[MinedRule]) -> Column:
    """Return, in order, the rules whose tokens are all in the array, using a first-token index."""
    index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        index[rule.tokens[0]].append(rule_id)

    def match_basket(basket: set[str]) -> list[MinedRule]:
        rule_ids = sorted(
            rule_id for token in basket for rule_id in index.get(token, ())
        )
        return [
            rules[rule_id]
            for rule_id in rule_ids
            if basket.issuperset(rules[rule_id].tokens)
        ]

    def match(baskets: pa.Array) -> pa.Array:
        return pa.array(
            [match_basket(set(basket)) for basket in baskets.to_pylist()],
            pa.list_(_RULE_TYPE),
        )

    return F.arrow_udf(match, _RULES_SCHEMA)(tokens)


def classify_urls(
    pages: DataFrame,
    mined_rules: Sequence[MinedRule],
    site_rules: Sequence[SiteRule] = (),
) -> DataFrame:
    """Add an allow or block `verdict` to every row of `pages`, based on its `url`.

    The longest matching site rule takes precedence and is recorded in `rule`. Otherwise the URL is
    blocked if a mined rule matches, with the best match in `mined_rule` and `confidence`. `host`
    and `path` are also added, and input columns with these six names are overwritten. A URL that is
    null or has no `://` gets an empty host and path, matches nothing and is allowed.
    """
    site_col = unique_column_name(pages, "_site")
    mined_col = unique_column_name(pages, "_best")
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    matched = parsed.withColumns(
        {
            site_col: longest_matching_rule(F.col("host"), F.col("path"), site_rules),
            mined_col: F.get(matching_rules(url_tokens("url"), mined_rules), 0),
        }
    )
    mined_verdict = F.when(matched[mined_col].isNull(), ALLOW).otherwise(BLOCK)
    output_columns = {
        "rule": matched[site_col]["rule"],
        "verdict": F.coalesce(matched[site_col]["verdict"], mined_verdict),
        "mined_rule": F.array_join(matched[mined_col]["tokens"], " "),
        "confidence": matched[mined_col]["confidence"],
    }
    return matched.withColumns(output_columns).drop(site_col, mined_col)


def _find_frequent_itemsets(
    baskets: DataFrame, tokens: Column, min_count: int
) -> _Counts:
    """Return the blocked and total row counts of itemsets in at least `min_count` blocked rows."""
    grouped = baskets.select(tokens.alias("key"), "blocked").groupBy("key")
    counts = grouped.agg(
        F.count_if("blocked").alias("hits"), F.count("*").alias("fits")
    )
    frequent = counts.filter(F.col("hits") >= min_count).collect()
    return {
        tuple(key): (blocked_matches, matches)
        for key, blocked_matches, matches in frequent
    }


def _split_by_confidence(
    counts: _Counts, total_blocked: int, config: MiningConfig
) -> tuple[list[MinedRule], list[_Tokens]]:
    """Split itemsets into rules and low-confidence itemsets that may qualify with another token."""
    rules, low_confidence = [], []
    for tokens, (blocked_matches, matches) in counts.items():
        if blocked_matches / matches >= config.min_confidence:
            rules.append(
                MinedRule(
                    tokens, blocked_matches / total_blocked, blocked_matches / matches
                )
            )
        else:
            low_confidence.append(tokens)
    return rules, low_confidence


class _CandidateItemsets:
    """Itemsets of `tokens` that reach `min_support` among the short or the long blocked URLs."""

    def __init__(
        self,
        baskets: DataFrame,
        tokens: list[str],
        min_support: float,
        config: MiningConfig,
    ):
        items = F.filter("tokens", lambda token: token.isin(tokens)).alias("items")
        urls = baskets.filter("blocked").select(items)
        is_long = F.size("items") > config.basket_tokens
        # Lower the threshold slightly so rounding cannot drop an itemset exactly at the boundary.
        min_support *= 1 - 1e-9
        self._long = (
            urls.filter(is_long).groupBy("items").agg(F.count("*").alias("copies"))
        )
        self._needed_in_long = min_support * urls.filter(is_long).count()
        frequent = (
            FPGrowth(minSupport=min_support).fit(urls.filter(~is_long)).freqItemsets
        )
        candidates = frequent.filter(F.size("items").between(2, config.rule_tokens))
        self._in_short = {frozenset(row["items"]) for row in candidates.collect()}

    def extending(
        self, low_confidence: list[_Tokens], size: int
    ) -> list[frozenset[str]]:
        """Return the candidates of this size whose immediate subsets are all `low_confidence`."""
        subsets = set(map(frozenset, low_confidence))
        candidates = self._in_short | self._in_long(low_confidence, size)
        return [
            tokens
            for tokens in candidates
            if all(tokens - {token} in subsets for token in tokens)
        ]

    def _in_long(self, low_confidence: list[_Tokens], size: int) -> set[frozenset[str]]:
        if not self._needed_in_long:
            return set()
        subsets = matching_rules(F.col("items"), list(map(MinedRule, low_confidence)))[
            "tokens"
        ]
        matched = self._long.withColumn("part", F.explode(subsets))
        extended = matched.withColumn(
            "token", F.explode(F.array_except("items", "part"))
        )
        counts = extended.groupBy(F.sort_array(F.array_append("part", F.col("token"))))
        counts = counts.agg(F.sum("copies").alias("ways"))
        # A URL is counted once for each low-confidence subset of the itemset.
        frequent = counts.filter(
            F.col("ways") >= size * math.ceil(self._needed_in_long)
        )
        return {frozenset(tokens) for tokens, _ in frequent.collect()}
