"""Allow or block URLs using any number of pattern rules.

Each rule is indexed by its literal token that occurs in the fewest URLs. A URL looks up candidate
rules by its own tokens, and only their regular expressions are evaluated. Rules and URLs are
joined as DataFrames, so a blocklist can hold millions of sites.

The host runs from the first ``://`` up to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
continues from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    length,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.llm.columns import flatten_struct
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.operators.shaping import unused_column_name
from tallyhouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_TOKEN_CHAR_PATTERN = "[a-z0-9]"

# Every URL gets this token, so rules without a literal token are evaluated against all URLs.
_CATCH_ALL_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from rows of ``verdict``, ``host`` and ``path``, named by host plus path.

    A rule matches its host and all subdomains if its path is a prefix of the URL's; a null path is
    treated as empty. The longest name takes priority. Rows without a host are dropped.
    """
    host = nullif(_ascii_lower(col("host")), lit(""))
    path = coalesce("path", lit(""))
    name = concat(host, path)
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit("(?![^/])"),
        _escape_regex(path),
    )
    literals = concat(host, lit(" "), path, lit("*"))
    return _build_rules(sites, "site", name, regex, literals, length(name))


def build_wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from rows of ``verdict`` and ``pattern``, with lower priority than site rules.

    A pattern matches case-insensitively anywhere in the host and path. ``*`` matches any text, and
    ``^`` matches a token boundary. Rows without a pattern are dropped.
    """
    pattern = nullif(col("pattern"), lit(""))
    boundary = f"(?:(?<!{_TOKEN_CHAR_PATTERN})|(?!{_TOKEN_CHAR_PATTERN}))"
    parts = transform(
        split(pattern, r"\*+"),
        lambda part: array_join(transform(split(part, r"\^"), _escape_regex), boundary),
    )
    # Atomic groups prevent catastrophic backtracking on patterns with many wildcards.
    regex = concat(lit(r"(?is)\A(?>.*?"), array_join(parts, ")(?>.*?"), lit(")"))
    return _build_rules(
        patterns, "wildcard", pattern, regex, format_string("*%s*", pattern), lit(0)
    )


def _build_rules(
    df: DataFrame,
    kind: str,
    name: Column,
    regex: Column,
    literals: Column,
    priority: Column,
) -> DataFrame:
    """Build the rule table, validating verdicts and extracting index tokens from ``literals``.

    Tokens adjacent to ``*`` are skipped, as they may be only part of a token in a matching URL.
    """
    whole_token_regex = f"(?<![a-z0-9*]){_TOKEN_CHAR_PATTERN}++(?!\\*)"
    tokens = regexp_extract_all(_ascii_lower(literals), lit(whole_token_regex), 0)
    error = raise_error(lit(f"A rule's verdict must be {ALLOW} or {BLOCK}."))
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(error)
    return df.where(name.isNotNull()).select(
        name.alias("rule"),
        lit(kind).alias("rule_kind"),
        verdict.alias("verdict"),
        priority.alias("priority"),
        regex.alias("regex"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_CATCH_ALL_TOKEN)))
        .alias("tokens"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the ``verdict`` of its top-priority rule.

    ``rule`` and ``rule_kind`` identify that rule. If none matches, they are null and the verdict is
    ``default``. Priority ties go to block rules, then to the name that sorts last. The row count is
    preserved.
    """
    join_key = unused_column_name(pages, "_address")
    rule_col = unused_column_name(pages)
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    keyed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    keyed = keyed.withColumn(join_key, concat("host", "path"))

    addresses = materialize(keyed.select(col(join_key).alias("address")).distinct())
    best_rule = F.max(struct("priority", "verdict", "rule", "rule_kind")).dropFields(
        "priority"
    )
    matches = (
        find_candidate_rules(addresses, rules)
        .where(regexp_like("address", col("regex")))
        .groupBy(col("address").alias(join_key))
        .agg(best_rule.alias(rule_col))
    )
    classified = flatten_struct(
        join_lookups(keyed, Lookup.unique(materialize(matches), join_key)).drop(
            join_key
        ),
        rule_col,
    )
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` (host plus path) to the rules indexed by its tokens."""
    tokens = regexp_extract_all(
        _ascii_lower(col("address")), lit(f"{_TOKEN_CHAR_PATTERN}+"), 0
    )
    token = explode(array_append(array_distinct(tokens), _CATCH_ALL_TOKEN)).alias(
        "token"
    )
    postings = addresses.select("address", token)
    frequencies = Lookup.unique(materialize(postings.groupBy("token").count()), "token")
    rule_tokens = join_lookups(
        rules.withColumn("token", explode("tokens")), frequencies
    )
    # A token that occurs in no URL has a null count, which sorts first.
    rarest_token = F.min(struct("count", "token"))["token"].alias("token")
    rule_index = rule_tokens.groupBy(*rules.drop("tokens").columns).agg(rarest_token)
    return join_lookups(postings, Lookup(materialize(rule_index), "token")).dropna(
        subset=["rule"]
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
