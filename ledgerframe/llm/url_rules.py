"""Allow and block rules for URLs, looked up by their rarest token.

A rule is a host and a path, such as ``example.com/en/``, and fits that host,
its subdomains and all paths that begin like its own. Every rule is filed
under the one of its host labels and path parts that the fewest URLs hold. The
tokens of a URL fetch the rules filed under them, and only the regular
expressions of those are run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOST = r"^.*?://([^/?#]*)"
PATH = r"^.*?://[^/?#]*([^?#]*)"
# So many rules are sent to every executor; more are joined like any other table.
BROADCAST_RULES = 100_000


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, f"(?s){HOST}", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, f"(?s){PATH}", 1), F.lit(""))


def rule_pattern(rule: str) -> str:
    """The regular expression of a rule, for host and path written together."""
    host, _, path = rule.partition("/")
    return rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"


def rule_tokens(rule: str) -> list[str]:
    """Tokens that every URL of a rule holds: host labels, and path parts that are complete."""
    host, _, path = rule.partition("/")
    return [f"{label}." for label in host.split(".")] + [f"/{part}" for part in path.split("/")[:-1] if part]


def _url_tokens(host: Column, path: Column) -> Column:
    """Host labels and path parts, after an empty token that stands for the row itself."""
    labels = F.transform(F.split(host, r"\."), lambda label: F.concat(label, F.lit(".")))
    parts = F.transform(F.split(path, "/"), lambda part: F.concat(F.lit("/"), part))
    return F.array_distinct(F.concat(F.array(F.lit("")), labels, parts))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    otherwise: str = "allow",
) -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` are (verdict, rule), with a slash after the host; of two with the
    same text the first holds, and of equally long ones that fit the last in code-point
    order. Returns one row per row of ``pages``: id, host,
    path, rule (null if none fits) and verdict (``otherwise`` if none fits). A
    null URL, or one without ``://``, has an empty host and path and no rule.
    Repeated rows are judged once and returned as often as they occur. An empty
    table gives an empty result.
    """
    verdicts = {rule: verdict for verdict, rule in reversed(rules)}
    spark = pages.sparkSession
    sent = F.broadcast if len(verdicts) <= BROADCAST_RULES else lambda table: table
    urls = pages.select(
        F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path")
    )
    tokens = urls.select("id", "host", "path", F.posexplode(_url_tokens(F.col("host"), F.col("path"))).alias("at", "token"))

    literals = [(token, rule) for rule in verdicts for token in rule_tokens(rule)]
    literals = sent(spark.createDataFrame(literals, "token string, rule string"))
    common = tokens.join(literals.select("token").distinct(), "token").groupBy("token").count()
    rarest = literals.join(common, "token", "left").groupBy("rule").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).getField("token").alias("token")
    )
    patterns = spark.createDataFrame(
        [(rule, verdict, rule_pattern(rule)) for rule, verdict in verdicts.items()],
        "rule string, verdict string, pattern string",
    )
    index = sent(rarest.join(patterns, "rule"))

    fits = F.rlike(F.concat("host", "path"), F.col("pattern"))
    best = F.max(F.when(fits, F.struct(F.length("rule"), "rule", "verdict")))
    judged = (
        tokens.join(index, "token", "left")
        .groupBy("id", "host", "path")
        .agg(best.alias("best"), F.count_if(F.col("at") == 0).alias("copies"))
    )
    return judged.select(
        F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"), F.explode(F.expr("sequence(1, copies)")).alias("copy"),
    ).drop("copy")
