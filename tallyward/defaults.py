"""Default dates for jobs. Each job that depends on one exposes it as a parameter."""

from datetime import date, datetime, timezone

# Stateful jobs split their input at this date into an initial historical load and an incremental load.
CUTOVER_DATE = date(2025, 10, 1)

# The as-of date for calculating ages, recency and deadlines.
REPORT_DATE = date(2025, 12, 31)


def resolve_run_time(
    warehouse_folder: str | None, run_time: datetime | None
) -> datetime:
    """Return `run_time`, defaulting to now. A persistent warehouse requires an explicit value to detect reruns."""
    if warehouse_folder and run_time is None:
        raise ValueError("a job that loads a kept warehouse needs a run_time")
    return run_time or datetime.now(timezone.utc)
