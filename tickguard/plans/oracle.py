"""Reference SQL for the queries whose result plain SQL can state, for DuckDB over the same tables.

Each ``sql/<name>.sql`` file computes one query from views named after the
landed tables; ``{other}`` inside a file stands for the SQL of another query
or of a shared fragment (``_name.sql``, not a query of its own).
The test suite runs these against the Spark jobs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_REF = re.compile(r"\{([A-Za-z_]\w*)\}")


def _raw(name: str) -> str:
    return resources.files("tickguard.plans").joinpath("sql", f"{name}.sql").read_text()


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The full SQL of ``name``, with references to other queries inlined."""
    text = _raw(name).strip().rstrip(";")
    return _REF.sub(lambda m: reference_sql(m.group(1)), text)


def oracle_queries() -> dict[str, str]:
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files("tickguard.plans").joinpath("sql").iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: reference_sql(n) for n in names}
