"""URL filtering by nested host and path rules: a sort-merge range join.

A host written backwards, label by label (``com.example.www.``), makes a rule's host a prefix of
all its subdomains, and a prefix is an interval in sorted order. Intervals of hosts nest or are
apart, so a sweep over the sorted interval ends and page hosts only has to remember the stack of
rules that are open. Each distinct host gets that stack once; its pages then test their paths.

A rule fits its host and every subdomain where the page's path starts with the rule's path; the
longest rule wins, then the one with the longer host, then ``block``. All rules of one host stand
in one row, so a single host may have thousands of rules, not billions.

Defined results: a null url, or one without ``://``, has an empty host and path and gets the default
verdict; rules with a null part fit nothing; repeated pages are judged alike; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored

#: (host, path, verdict)
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Sorts after every character of a host.
LAST = "\U0010ffff"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """A short list of rules as a table with columns host, path and verdict."""
    rows = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(("host", "path", "verdict"), r)]) for r in rules])
    return spark.range(1).select(F.inline(rows))


def _interval_ends(rules: DataFrame) -> DataFrame:
    """For each end of each rule host's interval, the stack of rules that are open from there on."""
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        lower_ascii(F.col("host")).alias("host"), "path", "verdict").withColumn("open_key", _key(_labels(F.col("host"))))
    hosts = rules.select("host", F.col("open_key").alias("key")).distinct()
    above = hosts.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(_labels(F.col("host")))), lambda n: _key(F.slice(_labels(F.col("host")), 1, n)))).alias("open_key"))
    order = F.struct((-F.length("host") - F.length("path")).alias("by_length"), (-F.length("host")).alias("by_host"),
                     (F.col("verdict") != "block").alias("by_verdict"), "host", "path", "verdict", "open_key")
    stacks = above.join(rules, "open_key").groupBy("key").agg(F.array_sort(F.collect_list(order)).alias("stack"))
    closed = stacks.withColumn("stack", F.filter("stack", lambda rule: rule["open_key"] != F.col("key")))
    return stacks.unionByName(closed.withColumn("key", F.concat("key", F.lit(LAST))))


def open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, stack) for each row of ``hosts``: the rules that fit it, the longest first."""
    events = _interval_ends(rules).unionByName(hosts.select("host", _key(_labels(F.col("host"))).alias("key")), allowMissingColumns=True)
    # Sorted ranges are swept side by side; each range starts with the stack that the last interval end before it left.
    ranges = stored(events.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "url-rule-sweep")
    left = ranges.groupBy("range").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last_stack"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("range", F.last("last_stack", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("range").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = ranges.select("range", "host", F.last("stack", ignorenulls=True).over(sweep).alias("stack"))
    return swept.where("host IS NOT NULL").join(carried, "range").select("host", F.coalesce("stack", "carried").alias("stack"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url", page_id: str = "page_id") -> DataFrame:
    """page_id, host, path, rule and verdict of each page."""
    parts = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rule = F.get(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    return (parts.join(open_rules(parts.select("host").distinct(), rules), "host", "left").withColumn("fits", rule)
            .select("page_id", "host", "path", F.concat("fits.host", "fits.path").alias("rule"),
                    F.coalesce("fits.verdict", F.lit(default)).alias("verdict")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by the site rules."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark, SITE_RULES))


#: The same verdicts for the site rules, by testing every rule against every page.
JUDGED_PAGES_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
  SELECT page_id, coalesce(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's')), '') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path FROM pages),
best AS (
  SELECT p.page_id, arg_max(r, length(r.host || r.path)) AS r
  FROM parts p JOIN rules r ON ('.' || p.host) LIKE ('%.' || r.host) AND starts_with(p.path, r.path) GROUP BY p.page_id)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN best USING (page_id)
"""
