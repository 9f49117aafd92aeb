"""Default dates for queries.

With a state directory, a query is a production job and defaults to the current date. Without one,
it is a dry run that persists nothing and defaults to the dates of the sample bank dataset.
"""

from datetime import date

from amberline.functions import times

RUN_DATE = date(2024, 1, 30)
FIRST_BUSINESS_DATE = date(2023, 11, 1)
FIRST_REPLAY_DATE = date(2024, 1, 27)
TRAINING_CUTOFF = date(2024, 1, 16)
ARCHIVE_CUTOFF = date(2024, 1, 1)


def resolve_run_date(run_date: date | None, state_dir: str | None) -> date:
    """Return `run_date`, defaulting to today in UTC if `state_dir` is set, else to `RUN_DATE`."""
    return run_date or (times.utc_today() if state_dir else RUN_DATE)


def required(
    name: str, value: date | None, state_dir: str | None, default: date
) -> date:
    """Return `value`, which is required if `state_dir` is set; dry runs fall back to `default`."""
    if state_dir and not value:
        raise ValueError(f"A job on a state folder needs its {name}")
    return value or default
