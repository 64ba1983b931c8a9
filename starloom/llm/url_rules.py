"""Allow and block rules for URLs, indexed by each rule's rarest literal token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    broadcast_if_small,
    to_keyed_rows,
    lower_ascii,
    unpack_rows,
)
from starloom.operators.joins import join_lookup
from starloom.runtime import checkpoint

RULE_SCHEMA = "host string, path string, verdict string"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A token adjacent to a wildcard may be part of a longer token in the URL, so it cannot be used as a join key.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
# Sentinel token added to every URL; rules without a whole token are indexed under it.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each `url` against the rules and add `host`, `path`, `rule` (e.g. "net/"; null if no match) and `verdict`.

    The host runs from the first "://" to the next "/", "?" or "#", with A-Z lowercased; the path continues to "?" or
    "#". Both are empty if the URL is null or has no "://". A rule (`RULE_SCHEMA`) matches its host and all subdomains
    if its path is a prefix of the URL path; "*" is a wildcard. The longest rule takes precedence, and "block" wins ties.
    Rules without a host or verdict are ignored, and a rule without a path matches every path.

    Each rule is indexed by its token that occurs in the fewest URLs. Joining on tokens yields each URL's candidate
    rules, and only their regexes are evaluated, so this scales to millions of rules. All rows, including duplicates,
    and all columns are preserved, except that existing columns named like the four outputs are overwritten.
    URLs that match no rule get the `default` verdict.
    """
    url_parts = [
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    ]
    keyed_df = to_keyed_rows(pages, F.concat(lower_ascii(url_parts[0]), url_parts[1]))
    tokens_df = (
        keyed_df.select("key")
        .distinct()
        .select(
            "key",
            F.explode(_extract_tokens(F.col("key"), _TOKEN_PATTERN)).alias("token"),
        )
    )
    matches_df = tokens_df.join(index_rules(rules, tokens_df), "token").filter(
        F.regexp_like("key", "pattern")
    )
    precedence = F.struct(
        F.length("rule").alias("length"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_match_df = matches_df.groupBy("key").agg(F.max(precedence).alias("winner"))
    output_columns = {
        "host": F.substring_index("key", "/", 1),
        "path": F.regexp_extract("key", "(?s)/.*", 0),
        "rule": F.col("winner.rule"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    return unpack_rows(join_lookup(keyed_df, best_match_df, "key"), output_columns)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Build an index with one row per rule: `rule`, `verdict`, `pattern` and the join key `token`.

    The join key is the rule's least frequent token in `url_tokens`. Ties go to the longest token.
    """
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    rule_glob = F.when(path == "", host).otherwise(F.concat(rule, F.lit("*")))
    candidates_df = rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        F.explode(_extract_tokens(rule_glob, _WHOLE_TOKEN_PATTERN)).alias("token"),
    )
    estimated_bytes = (
        candidates_df.agg(
            F.sum(F.octet_length(F.concat(*candidates_df.columns)) + 64)
        ).first()[0]
        or 0
    )
    matched_tokens_df = url_tokens.join(
        broadcast_if_small(candidates_df.select("token"), estimated_bytes),
        "token",
        "left_semi",
    )
    frequencies_df = candidates_df.join(
        broadcast_if_small(matched_tokens_df.groupBy("token").count(), estimated_bytes),
        "token",
        "left",
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index_df = frequencies_df.groupBy("rule", "verdict", "pattern").agg(
        F.min(sort_key)["token"].alias("token")
    )
    return broadcast_if_small(checkpoint(index_df), estimated_bytes)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array(F.lit(_MATCH_ALL_TOKEN))
    )


def _wildcard_to_regex(glob: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))
