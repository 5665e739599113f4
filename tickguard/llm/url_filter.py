"""URL filter: stated rules first, then a tree of path templates learned per host.

Rules name a host and a path prefix. What they allow or block labels part of the
urls; for all others the path template decides. Paths of a host form a tree by
segment, digits shown as ``#``. Going down from the root, a segment that leads to one
path only is variable and becomes ``?``, and branches whose blocked shares are
alike become one. A template is rejected when the smoothed share of blocked urls
among its labelled ones is high, so urls that nothing labelled resembles are allowed.
All of it runs on counts per host and path shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.llm.text import lower_ascii
from tickguard.session import run_folder


@dataclass(frozen=True)
class UrlRule:
    """``host/path`` with a verdict, for the host and its subdomains and all paths that start with the path."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: tuple[UrlRule, ...], value: str) -> Column:
    """``value`` (a field of the rule) of the longest rule that fits ``host`` and ``path``, else null."""
    fits = lambda r: ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path))
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    return F.coalesce(*[F.when(fits(r), F.lit(getattr(r, value))) for r in ordered], F.lit(None).cast("string"))


def next_segment(tree: DataFrame, level: int, min_z: float) -> DataFrame:
    """Rows of ``tree`` with segment number ``level`` added to their ``template``; ``done`` where that completes it.

    Labelled branches of a node fall into two sides, mostly blocked and mostly allowed. Those whose blocked
    share is within ``min_z`` standard errors of their side's are merged. A branch without labels stays by itself.
    """
    node = ["host", "template"]
    tree = tree.drop("done").withColumn("segment", F.get("segments", F.lit(level)))
    branches = tree.groupBy(*node, "segment").agg(
        F.sum("blocked").alias("b"),
        F.sum("labelled").alias("l"),
        (F.count("shape") == 1).alias("one_shape"),
        F.bool_or("several_paths").alias("several"),
    )
    variable = F.col("one_shape") & ~F.col("several") & ~F.contains("segment", F.lit("#"))
    side = F.when(variable | (F.col("l") == 0), None).when(2 * F.col("b") > F.col("l"), "?blocked").otherwise("?allowed")
    branches = branches.withColumns({"variable": variable, "side": side})
    sides = branches.where("side is not null").groupBy(*node, "side").agg(
        F.count("segment").alias("members"), ((F.sum("b") + 0.5) / (F.sum("l") + 1)).alias("share")
    )
    error = F.sqrt(F.col("share") * (1 - F.col("share")) * F.col("l"))
    alike = (F.col("members") > 1) & (F.abs(F.col("b") - F.col("share") * F.col("l")) <= min_z * error)
    steps = branches.join(sides, [*node, "side"], "left").select(
        *node, "segment", "variable", "one_shape", F.when(F.col("variable"), "?").when(alike, F.col("side")).otherwise(F.col("segment")).alias("step")
    )
    below = F.slice("segments", F.lit(level + 2), F.size("segments"))
    rest = F.when(F.col("one_shape") & ~F.col("variable"), below).otherwise(F.array().cast("array<string>"))
    return tree.join(steps, [*node, "segment"]).select(
        "host",
        "shape",
        "segments",
        "several_paths",
        "blocked",
        "labelled",
        F.concat("template", F.lit("/"), F.array_join(F.concat(F.array("step"), rest), "/")).alias("template"),
        (F.col("one_shape") | (F.size("segments") == level + 1)).alias("done"),
    )


def path_templates(spark: SparkSession, shapes: DataFrame, folder: str, min_z: float, prior: float, reject_above: float) -> DataFrame:
    """``template``, ``purity`` and ``rejected`` for each row of ``shapes`` (host, shape, several_paths, blocked, labelled).

    Each level of the tree is written below ``folder`` and read back, so plans stay small however deep paths go.
    Levels end where no two shapes share a branch. ``purity`` counts ``prior`` more urls, half of them blocked.
    """
    segments = F.filter(F.split("shape", "/"), lambda s: s != "")
    tree = shapes.withColumns({"segments": segments, "template": F.lit("")}).withColumn("done", F.size("segments") == 0)
    levels = [f"{folder}/level-0"]
    tree.write.parquet(levels[0])
    while not (growing := spark.read.parquet(levels[-1]).where("not done")).isEmpty():
        levels.append(f"{folder}/level-{len(levels)}")
        next_segment(growing, len(levels) - 2, min_z).write.parquet(levels[-1])
    paths = spark.read.parquet(*levels).where("done").select("host", "shape", "template", "blocked", "labelled")
    purity = (F.sum("blocked") + prior / 2) / (F.sum("labelled") + prior)
    judged = paths.groupBy("host", "template").agg(purity.alias("purity")).withColumn("rejected", F.col("purity") > reject_above)
    return paths.select("host", "shape", "template").join(judged, ["host", "template"])


def url_filter(
    spark: SparkSession,
    pages: DataFrame,
    rules: tuple[UrlRule, ...],
    id_col: str = "page_id",
    url_col: str = "url",
    min_z: float = 3.0,
    prior: float = 10.0,
    reject_above: float = 0.8,
) -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    ``verdict`` is ``allow`` or ``block``, by the longest fitting rule or else by the
    template. Urls without a host share one template of the empty host. Where rules
    label nothing, all is allowed. Repeated rows are judged alike. Other columns are not read.
    """
    folder = run_folder(spark, "url-filter")
    host, path = host_and_path(F.col(url_col).cast("string"))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumns({"rule": longest_rule(rules, "text"), "stated": longest_rule(rules, "verdict")})
    urls = urls.withColumn("shape", F.regexp_replace("path", "[0-9]+", "#"))

    shapes = urls.groupBy("host", "shape").agg(
        (F.min("path") < F.max("path")).alias("several_paths"),
        F.count(F.when(F.col("stated") == "block", 1)).alias("blocked"),
        F.count("stated").alias("labelled"),
    )
    templates = path_templates(spark, shapes, folder, min_z, prior, reject_above)
    return urls.join(templates, ["host", "shape"], "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        F.coalesce("stated", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        "template",
        "purity",
    )
