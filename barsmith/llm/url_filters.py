"""Allow or block URLs by pattern rules, using an inverted index to avoid testing every rule against every URL.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least frequent one in
the input URLs. Joining on a URL's tokens yields a few candidate rules, and only their regular expressions are
evaluated.

A rule has a ``host``, a ``path``, a ``verdict`` and a ``priority``. It matches that host and all its subdomains if
the URL's path starts with the rule's path. In both parts, ``*`` matches any characters and ``^`` matches a position
that is not inside a token. A token is a run of ASCII letters and digits.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.distribution import broadcast_if_small
from barsmith.sources.folders import materialize

URL_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[A-Za-z0-9]+"
# A token in a rule pattern with no adjacent wildcard that could extend it.
WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Index key for rules without a literal token. It is added to every URL's tokens.
CATCH_ALL_TOKEN = ""


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str = ""
    priority: int = 0


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Build the rules DataFrame for ``evaluate_urls`` from a short list. Prefer reading large rule sets from files."""
    schema = pa.schema(
        {
            "verdict": pa.string(),
            "host": pa.string(),
            "path": pa.string(),
            "priority": pa.int32(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default_verdict: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path`` and the applied ``rule``, ``verdict`` and ``priority`` for each ``url``.

    The host follows the first ``://`` and is lowercased (ASCII only); the path ends at ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. Among matching rules, the highest priority wins, then the longest
    rule, then ``block`` over ``allow``, then the last in lexicographic order. If no rule matches, ``rule`` is null
    and the verdict is ``default_verdict``.

    Every input row produces one output row, including duplicates and nulls, and URLs are never truncated. Other
    columns are ignored, as are rules with a null host or verdict. A null path is treated as empty and a null
    priority as 0.
    """
    url = F.coalesce("url", F.lit(""))
    host = _lower(F.regexp_extract(url, URL_PATTERN, 1))
    path = F.regexp_extract(url, URL_PATTERN, 2)
    parsed_urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    token_array = F.array_append(
        _extract_tokens(F.col("host"), F.col("path"), TOKEN_PATTERN), CATCH_ALL_TOKEN
    )
    url_tokens = (
        parsed_urls.select("host", "path")
        .distinct()
        .withColumn("token", F.explode(token_array))
    )

    candidates = url_tokens.join(
        broadcast_if_small(index_rules(rules, url_tokens)), "token"
    )
    matches = candidates.filter(
        F.regexp_like(F.concat("host", "path"), F.col("expression"))
    )
    best_rule = F.max(F.struct("priority", F.length("rule"), "verdict", "rule")).alias(
        "winner"
    )
    # Materialize before the join so that Spark can split partitions skewed by a very common URL.
    best_matches = materialize(
        matches.groupBy("host", "path").agg(best_rule), "winners"
    )
    verdict = F.coalesce("winner.verdict", F.lit(default_verdict)).alias("verdict")
    evaluated_urls = parsed_urls.join(best_matches, ["host", "path"], "left")
    return evaluated_urls.select(
        "page_id", "host", "path", "winner.rule", verdict, "winner.priority"
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule and its regex ``expression``, keyed by its rarest ``token`` in ``url_tokens``."""
    host = _lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    rule_tokens = rules.filter("host IS NOT NULL AND verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        regex.alias("expression"),
        F.explode_outer(
            _extract_tokens(host, F.concat(path, F.lit("*")), WHOLE_TOKEN_PATTERN)
        ).alias("token"),
    )
    unique_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    frequencies = (
        url_tokens.join(unique_tokens, "token", "left_semi")
        .groupBy("token")
        .agg(F.count("*").alias("urls"))
    )
    rarest_token = F.min(F.struct(F.coalesce("urls", F.lit(0)), "token")).token
    by_rule = rule_tokens.join(frequencies, "token", "left").groupBy(
        "rule", "verdict", "priority", "expression"
    )
    return materialize(
        by_rule.agg(F.coalesce(rarest_token, F.lit(CATCH_ALL_TOKEN)).alias("token")),
        "rule-index",
    )


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct host and path tokens, with path tokens prefixed by a slash."""
    path_tokens = F.transform(
        F.regexp_extract_all(path, F.lit(pattern), 0),
        lambda token: F.concat(F.lit("/"), token),
    )
    return F.array_union(F.regexp_extract_all(host, F.lit(pattern), 0), path_tokens)


def _pattern_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.+?()\[\]{}|$]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(TOKEN_BOUNDARY_PATTERN)),
        F.lit("*"),
        F.lit(wildcard),
    )
