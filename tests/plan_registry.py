"""Find a job by its query name among the plan modules."""

from tickguard.plans import (
    accounting, batch, detectors, feed, incremental, lake, markets, marts, reports, stream,
)

MODULES = (marts, markets, reports, detectors, lake, feed, stream, batch, incremental, accounting)


def job(name: str):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f) and getattr(f, "__module__", "") == m.__name__:
            return f
    raise KeyError(name)
