"""Allow or block URLs by host and path rules, using only DataFrame functions.

Each distinct (host, path) pair is expanded into the host suffix and path prefix combinations that a rule could
match. These are equi-joined to the rules on the first four bytes of their SHA-256 digests. The full digests
confirm a match, and the longest rule takes precedence. A URL is only compared with rules that share a hash prefix.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattvane.llm.corpus import run_steps, with_lookup_columns
from wattvane.workspace import pin

ALLOW, BLOCK = "allow", "block"
# Rule tables up to this size are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_RULE = 100

_RULE_TYPE = "struct<action: string, host: string, path: string>"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    return _ascii_lower(_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return _url_part(url, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rule table from a short list of ``(action, host, path)``. Read large rule sets from a table instead."""
    rule_array = F.array(
        *(F.struct(*map(F.lit, rule)).cast(_RULE_TYPE) for rule in rules)
    )
    return spark.range(1).select(F.inline(rule_array.cast(f"array<{_RULE_TYPE}>")))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages``, based on its ``url``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule matches its host and all subdomains if its
    path is a prefix of the URL path. The longest rule takes precedence, with ties broken by longer host, then block.
    If no rule matches, the verdict is ``default``. A null URL, or one without ``://``, has an empty host and path and
    matches no rule. Rules without a host or a known action are ignored, and a null path is treated as empty.
    Duplicate rows in ``pages`` are preserved, rules are deduplicated, and either table may be empty. The number of
    lookup keys per URL is bounded by the rules, regardless of URL length.
    """
    url_key = F.struct(
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    url_keys = pages.select(url_key.alias("key")).distinct()
    best_rules = run_steps(
        pages.sparkSession,
        lambda: _find_best_matching_rules(url_keys, rules, max_broadcast_bytes),
    )
    return with_lookup_columns(
        pages,
        url_key,
        best_rules,
        lambda matched_rule: {
            "host": url_key["host"],
            "path": url_key["path"],
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["action"], F.lit(default)),
        },
    )


def _find_best_matching_rules(
    url_keys: DataFrame, rules: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    valid = rules.filter((F.col("host") != "") & F.col("action").isin(ALLOW, BLOCK))
    valid = valid.select(
        "action",
        _ascii_lower(F.col("host")).alias("host"),
        F.concat_ws("", "path").alias("path"),
    )
    hashed_rules = pin(
        valid.distinct().withColumn(
            "rule_digest", _digest(F.col("host"), F.col("path"))
        )
    )
    label_counts, path_lengths, estimated_bytes = hashed_rules.agg(
        F.collect_set(_label_count(F.col("host"))),
        F.collect_set(F.length("path")),
        F.sum(F.octet_length("host") + F.octet_length("path") + _BYTES_PER_RULE),
    ).first()
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        hashed_rules = F.broadcast(hashed_rules)

    candidates = _build_lookup_digests(url_keys, label_counts, path_lengths).join(
        hashed_rules, _short(F.col("digest")) == _short(F.col("rule_digest"))
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule),
        F.length("host"),
        F.col("action") == BLOCK,
        rule.alias("rule"),
        "action",
    )
    confirmed_match = F.when(F.col("digest") == F.col("rule_digest"), precedence)
    best_matches = candidates.groupBy("key").agg(F.max(confirmed_match).alias("best"))
    return best_matches.filter(F.col("best").isNotNull()).select(
        "key", "best.rule", "best.action"
    )


def _build_lookup_digests(
    url_keys: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash each URL's host suffix and path prefix combinations, limited to the sizes that occur in the rules."""
    host, path = F.col("key.host"), F.col("key.path")

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.explode(
            F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= max_size)
        )

    expanded = url_keys.withColumn(
        "labels", explode_sizes(label_counts, _label_count(host))
    ).withColumn("length", explode_sizes(path_lengths, F.length(path)))
    suffix = F.call_function("substring_index", host, F.lit("."), -F.col("labels"))
    return expanded.select(
        "key", _digest(suffix, F.left(path, F.col("length"))).alias("digest")
    )


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of host and path, delimited by ``?`` because neither can contain one."""
    return F.sha2(F.concat_ws("?", host, path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _label_count(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
