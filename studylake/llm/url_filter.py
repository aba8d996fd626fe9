"""Allow or block URLs by pattern rules, using an inverted index to avoid evaluating every rule on every URL.

Each rule lists the complete tokens (runs of ASCII letters and digits) that a matching URL must contain, and is indexed
by the one that occurs in the fewest URLs. Joining on a URL's tokens yields its candidate rules, and only their regular
expressions are evaluated. Rules match against the concatenated host, path and query.

Rules are DataFrames, so they scale to blocklists of any size. The outputs of :func:`compile_site_rules` and
:func:`compile_pattern_rules` can be unioned.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.llm.tasks import row_key, text_column
from studylake.operators.joins import Lookup, lookup_join

# Hostname keywords that indicate gambling, pharmacy spam, pornography or pirated software.
BLOCKED_HOST_KEYWORDS = (
    "adult bets betting casino escort pills poker porn viagra warez xxx".split()
)

_HOST_START = r"\A(?:[^/?]*\.)?"
_WILDCARDS = {
    "*": "(?s:.*)",
    "#": "[^/?]*",
    "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))",
    "|": r"\z",
}
_CATCH_ALL_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"(\p{Punct})", r"\\$1")


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, glob_pattern: Column, priority: int
) -> DataFrame:
    """Build the rule table, validating actions and extracting index tokens.

    ``glob_pattern`` is the rule text with ``*`` wherever a token may continue. Tokens adjacent to a ``*`` may be
    incomplete and are skipped.
    """
    tokens = F.regexp_extract_all(
        glob_pattern, F.lit("(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"), 0
    )
    action = F.when(F.col("action").isin("allow", "block"), F.col("action"))
    return rules.select(
        name.alias("rule"),
        action.otherwise(
            F.raise_error(F.lit("a rule's action must be allow or block"))
        ).alias("verdict"),
        F.lit(priority).alias("priority"),
        regex.alias("regex"),
        tokens.alias("tokens"),
    ).filter("rule IS NOT NULL")


def compile_site_rules(sites: DataFrame, priority: int = 1) -> DataFrame:
    """Rules from rows of ``action``, ``host`` and ``path``, named like ``example.net/en/``.

    One fits its host and all subdomains, if the URL's path starts with its own. A null path is empty, and a row
    without a host is no rule.
    """
    host = F.translate("host", ascii_uppercase, ascii_lowercase)
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_HOST_START),
        _escape_regex(host),
        F.lit(r"(?=[/?]|\z)"),
        _escape_regex(path),
    )
    return _compile_rules(
        sites,
        F.concat(host, path),
        regex,
        F.concat(host, F.lit("/"), path, F.lit("*")),
        priority,
    )


def compile_pattern_rules(patterns: DataFrame, priority: int = 0) -> DataFrame:
    """Compile rows of ``action`` and ``pattern`` into case-sensitive rules that can match anywhere in a URL.

    A leading ``||`` anchors to the start of the host or one of its labels. ``*`` matches any text, ``#`` any text
    without ``/`` or ``?``, ``^`` a token boundary, and ``|`` the end of the URL. Rows with a null pattern are dropped.
    """
    is_anchored = F.col("pattern").startswith("||")
    body = F.regexp_replace("pattern", r"\A\|\|", "")
    wildcards = F.create_map(
        *(F.lit(text) for pair in _WILDCARDS.items() for text in pair)
    )
    regex_parts = F.transform(
        F.split(body, ""),
        lambda char: F.coalesce(F.try_element_at(wildcards, char), _escape_regex(char)),
    )
    regex = F.concat(
        F.when(is_anchored, _HOST_START).otherwise(""), F.array_join(regex_parts, "")
    )
    glob_pattern = F.concat(F.lit("*"), F.translate("pattern", "#", "*"), F.lit("*"))
    return _compile_rules(patterns, F.col("pattern"), regex, glob_pattern, priority)


def build_blocked_host_rules(spark: SparkSession) -> DataFrame:
    """Build pattern rules that block hosts containing any of the ``BLOCKED_HOST_KEYWORDS`` as a token."""
    patterns = F.explode(
        F.lit([f"||#^{keyword}^" for keyword in BLOCKED_HOST_KEYWORDS])
    ).alias("pattern")
    return compile_pattern_rules(
        spark.range(1, numPartitions=1).select(F.lit("block").alias("action"), patterns)
    )


def tokenize_urls(pages: DataFrame) -> DataFrame:
    """Return one row per distinct ``token`` in each page's ``url``, with the ``target`` that rules match against."""
    url = F.coalesce(text_column("url"), F.lit(""))
    target = F.concat(url_host(url), F.regexp_extract(url, "://[^/?#]*([^#]*)", 1))
    tokens = F.array_distinct(
        F.array_append(F.split("target", "[^A-Za-z0-9]+"), _CATCH_ALL_TOKEN)
    )
    targets = pages.select(
        row_key("page_id", "url").alias("row_key"), target.alias("target")
    )
    return targets.withColumn("token", F.explode_outer(tokens))


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token``. Rules with no complete token use a catch-all shared by every URL."""
    rule_tokens = Lookup.of(
        rules.withColumn("token", F.explode_outer("tokens")).drop("tokens")
    ).rows
    matched_tokens = lookup_join(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        ["token"],
        "left_semi",
    )
    token_counts = lookup_join(
        rule_tokens,
        matched_tokens.groupBy("token").agg(F.count("*").alias("urls")),
        ["token"],
        "left",
    )
    rarest_token = F.expr("min_by(token, (coalesce(urls, 0), -length(token), token))")
    by_rule = token_counts.groupBy("rule", "verdict", "priority", "regex")
    return by_rule.agg(F.coalesce(rarest_token, F.lit(_CATCH_ALL_TOKEN)).alias("token"))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, best-matching ``rule``, ``priority`` and ``verdict``.

    Matching rules are ranked by highest priority, then longest rule, then allow over block. If none match, the rule is
    null and the verdict is ``default``. Null URLs and URLs without ``://`` have an empty host and path. Duplicate rows
    and rows with null IDs are preserved, and other columns are ignored.
    """
    url_tokens = tokenize_urls(pages)
    index = Lookup.of(build_rule_index(rules, url_tokens))
    matches = index.join_to(
        url_tokens, ["token"], also=F.regexp_like("target", "regex"), stored=url_tokens
    )
    precedence = "(priority, length(rule), verdict = 'allow', rule, verdict)"
    best_matches = matches.groupBy("row_key").agg(
        F.expr(f"max({precedence}) AS winner")
    )
    url = text_column("url")
    keyed_pages = pages.select(
        "page_id", url, row_key("page_id", "url").alias("row_key")
    )
    return keyed_pages.join(best_matches, "row_key", "left").select(
        "page_id",
        "url",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "winner.rule",
        "winner.priority",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )
