"""Default parameters for the predefined jobs."""

SEASON = 2023

# The season for which no schedule was published.
UNSCHEDULED_SEASON = 2021

# Incremental jobs treat rows loaded before this cutoff as the initial load and the rest as the incremental batch.
LOAD_CUTOFF = "2023-11-01"


def loaded_before(cutoff: str) -> str:
    """Return a SQL predicate that selects the initial load: rows loaded before ``cutoff``."""
    return f"loaded_at < TIMESTAMP_NTZ '{cutoff}'"
