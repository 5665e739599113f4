"""Every job over an empty deployment, and results that do not depend on partitioning."""

import inspect

import pytest

from tests.compare import rows_of
from tests.plan_registry import MODULES
from tickguard.operators import contract, detectors, marts, normalize, windows


def _jobs():
    found = {}
    for m in MODULES:
        for name, f in vars(m).items():
            if name.startswith("_") or not inspect.isfunction(f) or f.__module__ != m.__name__:
                continue
            sig = inspect.signature(f)
            if list(sig.parameters)[:2] == ["spark", "base"] and sig.return_annotation in ("DataFrame", "DataFrame | None"):
                found[name] = f
    return found


JOBS = _jobs()


def test_registry_finds_the_jobs():
    assert {"price_minutely", "topic_to_lake", "batch_cycle", "incremental_coherence", "late_records"} <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_an_empty_deployment(spark, scratch, name):
    df = JOBS[name](spark, f"{scratch}/nothing-landed")
    rows = df.collect()
    if name in ("ingest_summary", "live_health", "total_reject_rate", "agreement_rate", "mean_brier"):
        assert len(rows) == 1
    elif name in ("health_scorecard", "batch_cycle", "freshness", "topic_to_lake", "frames_to_lake",
                  "row_accounting", "lake_to_marts", "data_tests", "marts_to_dashboard"):
        assert rows
    elif name == "publish_marts":
        assert len(rows) == 5
    elif name == "stream_progress":
        assert all(r.input_rows == 0 for r in rows)
    else:
        assert rows == [], name


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, data_dir, parts):
    base = f"{data_dir}/odd"
    valid = spark.read.parquet(f"{base}/lake_valid.parquet")
    shuffled = valid.repartition(parts)
    for op in (marts.price_minutely, windows.sliding_window_stats, detectors.latest_prices,
               detectors.trailing_price_range):
        assert rows_of(op(shuffled).collect()) == rows_of(op(valid).collect()), op.__name__
    bars, bars_p = marts.price_minutely(valid), marts.price_minutely(shuffled)
    assert rows_of(marts.coherence(bars_p).collect()) == rows_of(marts.coherence(bars).collect())
    assert rows_of(detectors.prior_volume_zscore(bars_p).collect()) == rows_of(detectors.prior_volume_zscore(bars).collect())
    topic = spark.read.parquet(f"{base}/event_topic.parquet")
    assert rows_of(contract.strict_validate(topic.repartition(parts)).collect()) == rows_of(contract.strict_validate(topic).collect())
    frames = spark.read.parquet(f"{base}/ws_frames.parquet")
    a = normalize.normalize_messages(normalize.with_events(normalize.split_frames(frames.repartition(parts))))
    b = normalize.normalize_messages(normalize.with_events(normalize.split_frames(frames)))
    assert rows_of(a.collect()) == rows_of(b.collect())
