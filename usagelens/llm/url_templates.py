"""URL filtering by rules and by per-host trees of path templates.

The segments of all paths form a tree per host, which grows until no branch has labels to split.  Segments that vary from page to page
become wildcards, sibling branches whose labelled pages do not differ significantly are merged,
and a template is rejected if the smoothed share of blocked pages below it is too high.  Pages
that a rule decides serve as labels.  A template with few labels leans on its parent, a host
without any on the whole crawl.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import stored

#: Levels of every tree; branches with both blocked and allowed pages go on as deep as their paths.
DEPTH = 3
#: A parent's segments are variable if there are many and each leads to few pages.
MANY, FEW_PAGES = 10, 3
#: Labelled pages that the parent's share counts for.
WEIGHT = 5.0
#: Normal deviate from which two branches differ.
DIFFERENT = 1.96
REJECT_AT = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both empty without ``://`` or for null."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def match_rules(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule, such as ``("block", "example.org/es/")``, fits its host and all subdomains if the path
    starts with the rule's path.  Of rules of equal length the longer host wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for say, text in sorted(rules, key=lambda x: (len(x[1]), x[1].find("/"))):
        own, slash, rest = text.partition("/")
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, say).otherwise(verdict)
    return rule, verdict


def _generalise(tree: DataFrame, depth: int) -> DataFrame:
    """Replace the segments at ``depth`` by a wildcard below parents whose segments vary."""
    parent, own = ["host", *(f"t{k}" for k in range(1, depth))], f"t{depth}"
    children = tree.where(F.col(own) != "").groupBy(*parent, own).agg(F.sum("pages").alias("pages"))
    spread = children.groupBy(*parent).agg(F.count("*").alias("kinds"), F.sum("pages").alias("under"))
    varies = (F.col("kinds") >= MANY) & (F.col("under") < FEW_PAGES * F.col("kinds"))
    variable = spread.where(varies).select(*parent, F.lit(True).alias("varies"))
    return tree.join(variable, parent, "left").withColumn(own, F.when((F.col(own) != "") & F.col("varies"), "*").otherwise(F.col(own))).drop("varies")


def _grow(tree: DataFrame, depth: int) -> DataFrame | None:
    """Add the segments at ``depth`` of branches that hold both blocked and allowed pages; None if there are none."""
    parent = ["host", *(f"t{k}" for k in range(1, depth))]
    mixed = tree.groupBy(*parent).agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"), F.max(F.size("parts")).alias("deepest"))
    mixed = mixed.where(f"bad > 0 and bad < n and deepest >= {depth}").select(*parent, F.lit(True).alias("mixed"))
    if mixed.isEmpty():
        return None
    segment = F.when(F.col("mixed"), F.get("parts", F.lit(depth - 1)))
    return tree.join(mixed, parent, "left").withColumn(f"t{depth}", F.coalesce(segment, F.lit(""))).drop("mixed")


def _host_purity(tree: DataFrame, overall: float) -> DataFrame:
    """Add the smoothed share of blocked pages of each host, which leans on that of the whole crawl."""
    share = (F.sum("blocked") + WEIGHT * F.lit(overall)) / (F.sum("labelled") + WEIGHT)
    return tree.join(tree.groupBy("host").agg(share.alias("purity")), "host")


def _purity(tree: DataFrame, depth: int) -> DataFrame:
    """Add the smoothed share of blocked pages of each branch at ``depth``, merged with similar siblings."""
    parent, own = ["host", *(f"t{k}" for k in range(1, depth))], f"t{depth}"
    nodes = tree.groupBy(*parent, own).agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"), F.first("purity").alias("above"))
    ranked = Window.partitionBy(*parent).orderBy(F.col("bad") / F.greatest("n", F.lit(1)), own)
    n, bad = F.lag("n").over(ranked), F.lag("bad").over(ranked)
    pooled = (bad + F.col("bad")) / F.greatest(n + F.col("n"), F.lit(1))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest(n, F.lit(1)) + 1 / F.greatest("n", F.lit(1))))
    gap = F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - bad / F.greatest(n, F.lit(1)))
    nodes = nodes.withColumn("new", F.coalesce((gap > DIFFERENT * error) & (n > 0), F.lit(False)).cast("int"))
    nodes = nodes.withColumn("branch", F.sum("new").over(ranked))
    merged = Window.partitionBy(*parent, "branch")
    share = (F.sum("bad").over(merged) + WEIGHT * F.col("above")) / (F.sum("n").over(merged) + WEIGHT)
    # Siblings without labels say nothing about a branch and take over the parent's share.
    nodes = nodes.withColumn("purity", F.when(F.col("n") > 0, share).otherwise(F.col("above"))).select(*parent, own, "purity")
    return tree.drop("purity").join(nodes, [*parent, own])


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Every row with host, path, the rule that decided or null, verdict, template and purity.

    ``verdict`` is allow or block.  ``purity`` is the smoothed share of blocked pages of the page's
    template.  Urls that are null or have no ``://`` share the template of the empty host.  Input
    columns with the names of new ones are replaced.
    """
    new = ["host", "path", "rule", "verdict", "template", "purity", "parts"]
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in new]
    host, path = host_and_path(F.col(f"`{url_col}`"))
    rows = pages.select(*kept, host.alias("host"), path.alias("path"))
    rule, verdict = match_rules(F.col("host"), F.col("path"), tuple(rules))
    rows = rows.withColumns({"rule": rule, "verdict": verdict, "parts": F.filter(F.split("path", "/"), lambda x: x != "")})
    # Numbers, with or without a file ending, and long hexadecimal names are ids.
    rows = rows.withColumn("parts", F.transform("parts", lambda x: F.regexp_replace(x, r"^(?:[0-9]+|[0-9a-fA-F-]{16,})(\.[A-Za-z0-9]+)?$", "*$1")))

    counts = rows.groupBy("host", "parts").agg(
        F.count("*").alias("pages"),
        F.count("verdict").alias("labelled"),
        F.count(F.when(F.col("verdict") == "block", 1)).alias("blocked"),
    )
    tree = stored(counts.withColumns({f"t{k}": F.coalesce(F.get("parts", F.lit(k - 1)), F.lit("")) for k in range(1, DEPTH + 1)}), "templates")
    total = tree.agg(F.sum("labelled"), F.sum("blocked")).first()
    for depth in range(1, DEPTH + 1):
        tree = stored(_generalise(tree, depth), "templates")
    while (grown := _grow(tree, depth + 1)) is not None:
        depth += 1
        tree = stored(_generalise(stored(grown, "templates"), depth), "templates")
    levels = range(1, depth + 1)
    tree = _host_purity(tree, (total[1] or 0) / max(1, total[0] or 0))
    for depth in levels:
        tree = stored(_purity(tree, depth), "templates")
    template = F.concat(F.lit("/"), F.array_join(F.filter(F.array(*[F.col(f"t{k}") for k in levels]), lambda x: x != ""), "/"))
    found = tree.select("host", "parts", template.alias("template"), "purity")
    judged = rows.join(found, ["host", "parts"], "left")
    own = F.when(F.col("purity") >= REJECT_AT, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", own)).drop("parts")
