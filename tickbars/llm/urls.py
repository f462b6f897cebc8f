"""Decide about URLs from rules and, where no rule fits, from templates of their paths.

Every host has a tree of path segments. Segments that look generated (with a
digit, or very long) become wildcards. Then, from the deepest level up,
branches whose labelled URLs are not significantly better or worse than those
of their siblings merge into one wildcard branch. What is left are templates
that matter. A template is rejected if the share of good labels among its URLs,
smoothed towards that of its host and of all URLs, falls below a limit.

URLs are counted per template before anything else, so the tree is small even
for a host with most of the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Levels of the tree. The last one holds all deeper segments of a path, each with its own wildcard.
DEPTH = 6
#: Labels that the prior counts as, and the share of good ones that a template needs.
PRIOR, PURITY = 5.0, 0.5
#: Standard errors by which a branch must differ from its siblings to stay apart.
DIFFERENT = 2.0


def host_of(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) for the host or a parent domain whose path starts the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last one that fits is the longest
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def segments(path: Column) -> Column:
    """The ``DEPTH`` levels of a path, generated segments as ``*``; missing levels are empty."""
    parts = F.transform(F.split(F.regexp_replace(path, "^/+", ""), "/+"),
                        lambda part: F.when(part.rlike(r"[0-9]|.{40}"), "*").otherwise(part))
    upper = [F.coalesce(F.get(parts, F.lit(k)), F.lit("")) for k in range(DEPTH - 1)]
    return F.array(*upper, F.array_join(F.slice(parts, DEPTH, 2**31 - 1), "/"))


def templates(labelled: DataFrame) -> DataFrame:
    """``host, path, template, purity`` for each raw path template of ``labelled (host, path, good)``.

    ``path`` and ``template`` are arrays of segments; ``good`` is true, false, or
    null for a URL without label. ``purity`` is the smoothed share of good ones.
    """
    tree = (labelled.groupBy("host", "path")
            .agg(F.count_if("good").alias("good"), F.count("good").alias("n")).withColumn("template", F.col("path")))
    for level in reversed(range(DEPTH)):
        open_ = F.transform("template", lambda x, i: F.when((i == level) & (x != ""), "*").otherwise(x))
        tree = tree.withColumn("parent", open_)
        siblings, branch = Window.partitionBy("host", "parent"), Window.partitionBy("host", "parent", "template")
        tree = tree.withColumns({"all_good": F.sum("good").over(siblings), "all_n": F.sum("n").over(siblings)}).withColumns({
            "own_good": F.sum("good").over(branch), "own_n": F.sum("n").over(branch)})
        share = F.try_divide("all_good", "all_n")
        error = F.sqrt(F.try_divide(F.greatest(share * (1 - share), F.lit(0.01)), F.col("own_n")))
        apart = F.abs(F.try_divide("own_good", "own_n") - share) > DIFFERENT * error  # null without labels
        tree = tree.select("host", "path", "good", "n", F.when(apart, F.col("template")).otherwise(F.col("parent")).alias("template"))

    def purity(prior: Column | float, *by: str) -> Column:
        inside = Window.partitionBy(*by)
        return (F.sum("good").over(inside) + PRIOR * prior) / (F.sum("n").over(inside) + PRIOR)

    good, n = labelled.agg(F.count_if("good"), F.count("good")).first()
    tree = tree.withColumn("host_purity", purity((good + PRIOR / 2) / (n + PRIOR), "host"))
    return tree.select("host", "path", "template", purity(F.col("host_purity"), "host", "template").alias("purity"))


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict, template, purity`` of each URL.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. The longest rule that
    fits decides. Its URLs also serve as labels: all others are judged by the
    purity of their template. A null URL, or one without ``://``, has an empty host and path.
    """
    split = pages.select(pages[key].alias(key), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None).cast("map<string,string>")
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumns({
        "decided": F.try_element_at(verdicts, "rule"), "segments": segments(F.col("path"))})
    tree = templates(ruled.select("host", F.col("segments").alias("path"), (F.col("decided") == "allow").alias("good")))
    rated = tree.select("host", F.col("path").alias("segments"), F.concat(F.lit("/"), F.array_join(F.array_remove("template", ""), "/")).alias("template"), "purity")
    return ruled.join(rated, ["host", "segments"]).select(
        key, "host", "path", "rule",
        F.coalesce("decided", F.when(F.col("purity") >= PURITY, "allow").otherwise("block")).alias("verdict"), "template", "purity")
