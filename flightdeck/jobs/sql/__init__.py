"""Reference SQL for jobs whose result a plain SQL query can state.

Each ``NAME.sql`` file states in DuckDB-compatible SQL what the job ``NAME`` returns over
the input tables registered as views under their own names. ``{other}`` placeholders
inline another file's query, so the definitions compose the way the models do, and
``{exact_mean(column, places)}`` / ``{exact_sum(column, places)}`` stand for a mean or sum
of a reading rounded half-up on its exact decimal value.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")
_ROUNDED = re.compile(r"\{(exact_mean|exact_sum)\(([a-z_0-9]+), ([0-9])\)\}")


def _exact(kind: str, column: str, places: str) -> str:
    """Half-up rounding of an exact decimal mean or sum, in integer arithmetic.

    DuckDB divides decimals in double precision, so the exact value is formed from the
    sum in millionths: ``(2|S| + n k) // (2 n k)`` with ``k = 10^(6 - places)``.
    """
    step = 10 ** (6 - int(places))
    micros = f"CAST(sum(CAST(CASE WHEN NOT isnan({column}) THEN {column} END AS DECIMAL(24,6))) * 1000000 AS HUGEINT)"
    count = f"count({column})" if kind == "exact_mean" else "1"
    rounded = f"sign({micros}) * ((2 * abs({micros}) + {count} * {step}) // (2 * {count} * {step}))"
    nan = {"exact_mean": "avg", "exact_sum": "sum"}[kind]
    return (
        f"(CASE WHEN count(*) FILTER (WHERE isnan({column})) > 0 THEN {nan}({column}) "
        f"WHEN count({column}) = 0 THEN NULL "
        f"ELSE CAST({rounded} AS DOUBLE) / {10 ** int(places)}.0 END)"
    )


def available() -> list[str]:
    """Names of the jobs stated in SQL; files starting with ``_`` are shared parts."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql(name: str) -> str:
    """The SQL text of ``name`` with every placeholder expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    text = _ROUNDED.sub(lambda m: _exact(*m.groups()), text)
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text)
