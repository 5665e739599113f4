"""Data tests on staging and marts: failing rows per test, one aggregate per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickguard.schemas import EVENT_TYPES

RECONCILIATION_STATUSES = ("BOTH", "STREAM_ONLY", "BATCH_ONLY")


def not_null(col: str) -> Column:
    return F.col(col).isNull()


def accepted_range(col: str, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Fails values outside [lo, hi]; nulls pass and NaN fails, since NaN sorts above every number."""
    return ~F.col(col).between(lo, hi)


def accepted_values(col: str, values) -> Column:
    """Fails values outside the exact, case-sensitive list; nulls pass."""
    return ~F.col(col).isin(*values)


def run_tests(table: str, df: DataFrame, tests: list[tuple[str, str, Column]]) -> DataFrame:
    """Failing-row counts of several tests over one table, in a single pass, as (test, failures) rows."""
    agg = df.agg(*[F.count_if(cond).alias(f"_t{i}") for i, (_, _, cond) in enumerate(tests)])
    names = [f"{kind}:{table}.{col}" for kind, col, _ in tests]
    stacked = ", ".join(f"'{n}', _t{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"stack({len(tests)}, {stacked}) as (test, failures)").select(
        "test", F.col("failures").cast("bigint").alias("failures")
    )


def data_tests(
    stage: DataFrame, bars: DataFrame, coherence: DataFrame, reconciliation: DataFrame, calibration: DataFrame
) -> DataFrame:
    """The nine data tests the batch must pass before publishing."""
    parts = [
        run_tests("stage_events", stage, [
            ("not_null", "event_id", not_null("event_id")),
            ("not_null", "price", not_null("price")),
            ("accepted_range", "price", accepted_range("price")),
            ("accepted_values", "event_type", accepted_values("event_type", EVENT_TYPES)),
        ]),
        run_tests("price_minutely", bars, [
            ("not_null", "last_price", not_null("last_price")),
            ("accepted_range", "last_price", accepted_range("last_price")),
        ]),
        run_tests("coherence", coherence, [("not_null", "is_incoherent", not_null("is_incoherent"))]),
        run_tests("reconciliation", reconciliation, [
            ("accepted_values", "reconciliation_status",
             accepted_values("reconciliation_status", RECONCILIATION_STATUSES)),
        ]),
        run_tests("calibration", calibration, [("accepted_range", "brier_score", accepted_range("brier_score"))]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_passed(results: DataFrame) -> bool:
    """True when no test has failures; collects one number."""
    worst = results.agg(F.coalesce(F.max("failures"), F.lit(0)).alias("m")).first()
    return worst["m"] == 0
