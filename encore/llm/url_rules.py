"""Allow and block rules for URLs.

A URL is expanded into expressions, one for every host suffix and path prefix
that a rule could name.  Expressions and rules meet in an equi-join on the
first four bytes of their digests; full digests confirm a match, and the
longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    # A host has no slash, so the first one tells host and path apart.
    return F.unhex(F.sha2(F.concat(host, F.lit("/"), path), 256))


def _host_suffixes(host: Column, most_labels: int) -> Column:
    labels = F.slice(F.reverse(F.split(host, r"\.")), 1, most_labels)
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.array_join(F.reverse(F.slice(labels, F.lit(1), n)), "."))


def _path_prefixes(path: Column, lengths: list[int]) -> Column:
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path))
    return F.transform(fitting, lambda n: F.substring(path, F.lit(1), n))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = ALLOW) -> DataFrame:
    """The verdict on every URL of a table, with all its columns in ``doc``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains where the URL's path starts with
    the rule's path.  The rule with the longest host and path together wins;
    of equally long ones that with the longer host, then a block.  Adds
    ``host``, ``path``, ``rule`` (host and path of the rule, NULL where none
    fits) and ``verdict`` (``default`` where none fits).

    A NULL URL and one without ``://`` have an empty host and path, which only
    a rule for an empty host fits.  Rules with a NULL field are ignored; a NULL
    page id, repeated rows and repeated URLs are judged like any other.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct().select(
        F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        .alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    # A few hundred numbers at most: URLs are a few thousand characters long.
    shape = rules.agg(F.collect_set(F.length("rule_path")),
                      F.max(F.size(F.split("rule_host", r"\.")))).first()
    lengths, most_labels = sorted(shape[0]) or [0], shape[1] or 1

    judged = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("doc"),
                          url_host(pages[f"`{url_col}`"]).alias("host"),
                          url_path(pages[f"`{url_col}`"]).alias("path"))
    # Only as much of a path as a rule can name takes part, once per host.
    judged = judged.withColumn("head", F.substring("path", 1, lengths[-1]))
    places = judged.select("host", "head").distinct()
    expressions = (places
                   .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), most_labels)))
                   .withColumn("prefix", F.explode(_path_prefixes(F.col("head"), lengths)))
                   .select("host", "head", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
                   .withColumn("short", F.substring("digest", 1, 4)))
    listed = (rules.withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path")))
              .withColumn("rule_short", F.substring("rule_digest", 1, 4)))
    precedence = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"),
                          F.length("rule_host").alias("host_length"),
                          (F.col("rule_verdict") == BLOCK).alias("blocks"),
                          F.concat("rule_host", "rule_path").alias("rule"),
                          F.col("rule_verdict").alias("verdict"))
    verdicts = (expressions.join(listed, F.col("short") == F.col("rule_short"))
                .where("digest = rule_digest")
                .groupBy(F.col("host").alias("_host"), F.col("head").alias("_head"))
                .agg(F.max(precedence).alias("best")))
    return (judged.join(verdicts, (F.col("host") == F.col("_host"))
                        & (F.col("head") == F.col("_head")), "left")
            .select("doc", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
