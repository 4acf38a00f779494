"""Allow or block pages by URL using host and path rules, falling back to a URL blocklist."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from shiftledger.llm.bloom import BITS_PER_VALUE, flag_membership
from shiftledger.llm.corpus import materialize

# Captures the host, path and query string after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Matches user info, "www." and "m." prefixes, a trailing dot and default ports.
_HOST_STRIP_PATTERN = r"^(?:.*@)?(?:(?:www|m)\.(?=.+\..))?|\.?(?::(?:80|443)?)?$"
# Matches empty query parameters and tracking parameters.
_IGNORED_PARAM_PATTERN = r"(?i)^(?:$|(?:utm_[a-z]+|gclid|fbclid|msclkid|ref)(?:=|$))"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, fragment, user info, default port, `www.` or `m.` prefix, tracking parameters,
    and repeated or trailing slashes. Lowercases the host and sorts the query parameters.
    """
    url = btrim(url, lit(" \t\r\n"))
    host = regexp_replace(_extract_host(url), _HOST_STRIP_PATTERN, "")
    path = regexp_replace(regexp_extract(url, _URL_PARTS_PATTERN, 2), "/(?=/|$)", "")
    params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    filtered_params = F.filter(
        params, lambda param: ~param.rlike(_IGNORED_PARAM_PATTERN)
    )
    query = regexp_replace(
        array_join(sort_array(filtered_params), "&"), r"\A(?!\z)", "?"
    )
    return concat(nullif(host, lit("")), path, query)


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = BITS_PER_VALUE,
) -> DataFrame:
    """Return the `host`, `path`, matching `rule` and `verdict` for each (`page_id`, `url`) row.

    The longest matching rule wins, and block rules win ties. If no rule matches, a page is blocked
    when its `canonical_url` equals a canonicalized `url` in the blocklist; `bloom_hit` and
    `is_listed` report the Bloom filter check and the exact match. A URL that is null or lacks "://"
    has an empty host and path and is allowed. Duplicate pages are kept, and duplicate blocklist
    entries have no effect. No other columns are read. Empty input returns no rows, and an empty
    blocklist blocks nothing.
    """
    url = coalesce(pages_df["url"], lit(""))
    parsed_df = pages_df.select(
        "page_id",
        _extract_host(url).alias("host"),
        regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path"),
        canonicalize_url(url).alias("canonical_url"),
    )
    blocked_urls_df = blocklist_df.select(
        canonicalize_url(blocklist_df["url"]).alias("canonical_url")
    )
    flagged_df = flag_membership(
        materialize(parsed_df).rows, blocked_urls_df, "canonical_url", bits_per_url
    )

    blocklist_verdict = when(col("is_listed"), "block").otherwise("allow")
    rule_verdicts = [
        when(_matches_rule(rule), _verdict_struct(rule.name, rule.verdict))
        for rule in _sort_by_specificity(rules)
    ]
    classified_df = flagged_df.withColumn(
        "ruling", coalesce(*rule_verdicts, _verdict_struct(None, blocklist_verdict))
    )
    return classified_df.select(
        "page_id", "host", "path", "ruling.*", "canonical_url", "bloom_hit", "is_listed"
    )


def _extract_host(url: Column) -> Column:
    return translate(
        regexp_extract(url, _URL_PARTS_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def _sort_by_specificity(rules: Sequence[UrlRule]) -> list[UrlRule]:
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )


def _matches_rule(rule: UrlRule) -> Column:
    matches_host = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
    return matches_host & col("path").startswith(rule.path)


def _verdict_struct(rule_name: str | None, verdict: Column | str) -> Column:
    return struct(
        lit(rule_name).cast("string").alias("rule"), lit(verdict).alias("verdict")
    )
