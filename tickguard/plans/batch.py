"""The scheduled batch: resolutions snapshot, mart build, data tests, publishing and health.

``lake_to_marts`` writes ``price_minutely`` once and reads it back for the four
marts built on it, so the bars are computed a single time per build and each
later mart starts from a short plan over Parquet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickguard.operators import contract, marts, normalize, quality, reports
from tickguard.plans.common import lake
from tickguard.schemas import BARS_SCHEMA, RESOLUTIONS_SCHEMA, ZONE_SCHEMAS
from tickguard.session import run_folder
from tickguard.sources.lake import Lake, read_zone
from tickguard.sources.sinks import read_built, replace_table
from tickguard.sources.versions import read_version, write_version

log = logging.getLogger(__name__)

# The eight marts in build order.
MART_NAMES = (
    "price_minutely",
    "coherence",
    "volume_anomalies",
    "calibration",
    "reconciliation",
    "ingest_summary",
    "dead_letter_reasons",
    "flagged_recent",
)
# Marts the dashboards read from the serving location.
PUBLISHED_MARTS = ("coherence", "calibration", "reconciliation", "ingest_summary", "dead_letter_reasons")


def refresh_resolutions_snapshot(tables: Lake, out: str) -> DataFrame:
    """Replace the resolutions snapshot at ``out`` from the market listings; returns the stored rows.

    When reading the listings or writing fails, the last snapshot stays.
    """
    write_version(normalize.resolutions(normalize.flatten_resolutions(tables.meta)), out)
    return read_version(tables.spark, out, RESOLUTIONS_SCHEMA)


def build_marts(tables: Lake, resolutions: DataFrame, out: str) -> dict[str, str]:
    """Rebuild every mart in full under ``out``; returns the path of each."""
    spark = tables.spark
    paths = {name: f"{out}/{name}" for name in MART_NAMES}
    replace_table(marts.price_minutely(contract.stage_events(tables.valid)), paths["price_minutely"])
    bars = read_zone(spark, paths["price_minutely"], BARS_SCHEMA)
    built = {
        "coherence": marts.coherence(bars),
        "volume_anomalies": marts.volume_anomalies(bars),
        "calibration": marts.calibration(resolutions, bars),
        "reconciliation": marts.reconciliation(tables.flagged, bars),
        "ingest_summary": marts.ingest_summary(tables.valid, tables.dlq),
        "dead_letter_reasons": marts.dead_letter_reasons(tables.dlq),
        "flagged_recent": marts.flagged_recent(tables.flagged),
    }
    for name, df in built.items():
        replace_table(df, paths[name])
    return paths


def mart_counts(spark: SparkSession, marts_by_name: dict[str, DataFrame]) -> DataFrame:
    """Rows of each mart, counted in one job over their union."""
    names = spark.createDataFrame([(n,) for n in marts_by_name], "mart string")
    union = names.limit(0)
    for name, df in marts_by_name.items():
        union = union.unionByName(df.select(F.lit(name).alias("mart")))
    counts = union.groupBy("mart").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, "mart", "left").select("mart", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def stored(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def tests_over(spark: SparkSession, tables: Lake, paths: dict[str, str]) -> DataFrame:
    return quality.data_tests(
        contract.stage_events(tables.valid),
        spark.read.parquet(paths["price_minutely"]),
        spark.read.parquet(paths["coherence"]),
        spark.read.parquet(paths["reconciliation"]),
        spark.read.parquet(paths["calibration"]),
    )


def tested(spark: SparkSession, tables: Lake, paths: dict[str, str], out: str) -> bool:
    """Run the data tests over the written marts and store their results at ``out``; True when all pass."""
    replace_table(tests_over(spark, tables, paths), out)
    results = spark.read.parquet(out)
    passed = quality.all_passed(results)
    if not passed:
        log.warning("data tests failed, see %s", out)
    return passed


def read_published(spark: SparkSession, serving: str, name: str) -> DataFrame:
    """A mart as last published to ``serving``, with its declared columns; empty if it never was."""
    return read_version(spark, f"{serving}/{name}", ZONE_SCHEMAS[name])


def publish(spark: SparkSession, built: str, dest: str, names=PUBLISHED_MARTS) -> DataFrame:
    """Copy built marts from ``built`` to ``dest`` (any Hadoop URI), each in place of its last copy.

    Readers see the last copy until the new one is whole (see ``read_published``). A mart that was never built is
    skipped. Returns rows per exported mart, read back from the destination.
    """
    exported = {}
    for name in names:
        df = read_built(spark, f"{built}/{name}")
        if df is None:
            log.info("mart %s is not built yet; skipped", name)
            continue
        write_version(df, f"{dest}/{name}")
        exported[name] = read_published(spark, dest, name)
    if not exported:
        return spark.createDataFrame([], "mart string, rows bigint")
    return mart_counts(spark, exported)


def refresh_resolutions(spark: SparkSession, base: str) -> DataFrame:
    """Store which outcome token of each closed market won, from the market listings; the stored rows."""
    return refresh_resolutions_snapshot(lake(spark, base), f"{run_folder(spark, 'resolutions')}/resolutions")


def lake_to_marts(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the eight marts from the lake and a fresh resolutions snapshot, then test them; rows per mart.

    The results of the data tests are stored beside the marts.
    """
    tables = lake(spark, base)
    run = run_folder(spark, "lake-to-marts")
    resolutions = refresh_resolutions_snapshot(tables, f"{run}/resolutions")
    paths = build_marts(tables, resolutions, f"{run}/marts")
    tested(spark, tables, paths, f"{run}/data_tests")
    return mart_counts(spark, stored(spark, paths))


def publish_to(tables: Lake, run: str) -> DataFrame:
    """Build the marts below ``run``, then export those of the dashboard to its serving folder if every data test passes."""
    spark = tables.spark
    resolutions = refresh_resolutions_snapshot(tables, f"{run}/resolutions")
    paths = build_marts(tables, resolutions, f"{run}/marts")
    names = PUBLISHED_MARTS if tested(spark, tables, paths, f"{run}/data_tests") else ()
    return publish(spark, f"{run}/marts", f"{run}/serving", names)


def publish_marts(spark: SparkSession, base: str) -> DataFrame:
    """Build, test and publish the marts of the dashboard; rows per published mart."""
    return publish_to(lake(spark, base), run_folder(spark, "publish-marts"))


def run_cycle(tables: Lake, state: str, serving: str) -> DataFrame:
    """One batch cycle over ``state`` (snapshot and marts) that publishes to ``serving`` when tests pass.

    A failed refresh keeps the previous resolutions snapshot. Returns the health
    scorecard over the marts just built.
    """
    spark = tables.spark
    snapshot = f"{state}/resolutions"
    try:
        resolutions = refresh_resolutions_snapshot(tables, snapshot)
    except Exception as err:
        log.warning("resolutions refresh failed (%s); keeping the last snapshot", err)
        resolutions = read_version(spark, snapshot, RESOLUTIONS_SCHEMA)
    paths = build_marts(tables, resolutions, f"{state}/marts")
    if tested(spark, tables, paths, f"{state}/data_tests"):
        publish(spark, f"{state}/marts", serving).collect()
    coherence = spark.read.parquet(paths["coherence"])
    return reports.health_scorecard(
        spark.read.parquet(paths["ingest_summary"]),
        coherence,
        reports.agreement_rate(spark.read.parquet(paths["reconciliation"])),
    )


def batch_cycle(spark: SparkSession, base: str) -> DataFrame:
    """One scheduled batch cycle over the lake; returns the health scorecard."""
    run = run_folder(spark, "batch-cycle")
    return run_cycle(lake(spark, base), f"{run}/state", f"{run}/serving")


def marts_to_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Build and publish the marts, then read the published copies back for the figures of the dashboard."""
    run = run_folder(spark, "dashboard")
    publish_to(lake(spark, base), run)
    return reports.dashboard_figures({name: read_published(spark, f"{run}/serving", name) for name in PUBLISHED_MARTS})
