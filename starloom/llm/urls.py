"""The parts and tokens of URLs, and hand-written rules on them. These are plain expressions."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


class SiteRule(NamedTuple):
    """A verdict on the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """From the first `://` up to `/`, `?` or `#`, with A-Z in lower case. Without `://`, empty."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """From the end of the host up to `?` or `#`. Without `://`, empty."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """The distinct lower-case words of host, path and query, as in `host:news` or `path:2020`."""

    def tokens(name: str, number: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, number)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(tokens("host", 1), tokens("path", 2), tokens("query", 3))
    )


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[SiteRule]
) -> Column:
    """A struct of the longest fitting `rule`, as host and path, and its `verdict`; else null.

    Of equally long rules the first given wins. Every rule is a branch of one expression, which
    suits the hundreds that people maintain by hand.
    """
    branches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.named_struct(
                *map(F.lit, ("rule", rule.host + rule.path, "verdict", rule.verdict))
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *branches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_url_part(url: Column | str, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_QUERY, number), F.lit(""))
