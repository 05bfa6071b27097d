"""URL allowlists and blocklists, matched on hashed host and path expressions.

Each URL is expanded into the *expressions* a rule could match: a host suffix combined with a path
prefix. Expressions are equi-joined to rules on the first four bytes of their SHA-256 digests,
matches are verified against the full digest, and the longest matching rule takes precedence.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwing.llm.frames import bind, checkpoint
from ledgerwing.operators.joins import broadcast_if_small, join_summary

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SHORT_HASH_BYTES = 4


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of rules such as ``("block", "example.com/ads/")``."""
    rows = [
        F.array(F.lit(host), F.lit(slash + path), F.lit(verdict))
        for verdict, rule in rules
        for host, slash, path in [rule.partition("/")]
    ]
    exploded = spark.range(1).select(
        F.explode(F.array(*rows).cast("array<array<string>>"))
    )
    return exploded.select(*(F.col("col")[i] for i in range(3))).toDF(
        "host", "path", "verdict"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to a DataFrame with a ``url`` column.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule wins; ties go to the longer host, then
    to the blocking rule. If no rule matches, ``rule`` is null and the verdict is ``default``. A
    null rule path is treated as empty, and rules without a host or a valid verdict are ignored.

    Every input row is returned exactly once, including duplicates and rows without an id.
    """
    rules_by_hash = checkpoint(_group_rules_by_hash(rules), "url-rules")
    url = F.coalesce("url", F.lit(""))
    parsed = pages.drop("rule", "verdict").withColumns(
        {
            "host": _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    matches = (
        _expand_url_expressions(parsed.select("host", "path"), rules_by_hash)
        .join(broadcast_if_small(rules_by_hash), "short_hash")
        .select(
            "host",
            "path",
            F.try_element_at("by_digest", F.col("digest")).alias("match"),
        )
        .filter(F.col("match").isNotNull())
    )
    best_matches = (
        matches.groupBy("host", "path")
        .agg(F.max("match").alias("match"))
        .select("host", "path", "match.rule", "match.verdict")
    )
    classified = join_summary(parsed, best_matches, ["host", "path"], "left")
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _group_rules_by_hash(rules: DataFrame) -> DataFrame:
    """Group rules by short hash into maps keyed by full digest.

    The fields of each rule struct are ordered so that comparing structs gives rule precedence.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
        "host",
        "path",
    )
    digest = _digest(F.col("host"), F.col("path"))
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .groupBy(_short_hash(digest).alias("short_hash"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct(digest, precedence))).alias(
                "by_digest"
            )
        )
    )


def _expand_url_expressions(urls: DataFrame, rules_by_hash: DataFrame) -> DataFrame:
    """Explode each URL into one row per candidate expression.

    Only host label counts and path lengths that occur in the rules are generated, so the longest
    rule bounds both the size of these sets and the number of rows per URL.
    """
    label_counts, path_lengths, mid_segment_lengths = (
        F.lit(sorted(lengths)).cast("array<int>")
        for lengths in rules_by_hash.select(F.inline(F.map_values("by_digest")))
        .agg(
            F.collect_set(F.size(_split_host_labels("host"))),
            F.collect_set(F.length("path")),
            F.collect_set(F.when(~F.col("path").endswith("/"), F.length("path"))),
        )
        .first()
    )

    def get_host_suffixes(labels: Column) -> Column:
        counts = F.filter(label_counts, lambda count: count <= F.size(labels))
        return F.transform(
            counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
        )

    def is_candidate_length(length: Column) -> Column:
        ends_with_slash = F.substring("path", length, 1) == "/"
        return (length <= F.length("path")) & (
            ends_with_slash | F.array_contains(mid_segment_lengths, length)
        )

    path_prefixes = F.transform(
        F.filter(path_lengths, is_candidate_length), lambda n: F.left("path", n)
    )
    return (
        urls.withColumn(
            "host_suffix",
            F.explode(bind(_split_host_labels("host"), get_host_suffixes)),
        )
        .withColumn("path_prefix", F.explode(path_prefixes))
        .withColumn("digest", _digest(F.col("host_suffix"), F.col("path_prefix")))
        .withColumn("short_hash", _short_hash(F.col("digest")))
    )


def _split_host_labels(host: str) -> Column:
    return F.split(host, r"\.")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column, path: Column) -> Column:
    """Hash host and path with SHA-256. Neither can contain ``#``, so it is a safe delimiter."""
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _short_hash(digest: Column) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, _SHORT_HASH_BYTES)), 16, 10).cast("long")
