"""Guards that stop a job before it writes anything."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataViolation(RuntimeError):
    """Raised when input rows break a key or reference rule a job depends on."""


def require_empty(violations: DataFrame, what: str, sample: int = 5) -> None:
    """Fail when ``violations`` has rows; only ``sample`` rows ever reach the driver."""
    rows = violations.limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise DataViolation(f"{what}: {shown}")
