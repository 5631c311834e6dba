"""Canonical column names and the rules that map feed columns to them."""

from collections.abc import Callable, Iterable

IDENTIFIERS = ("player_id", "player_name", "game_id", "game_date")
SLATE_COLUMNS = (*IDENTIFIERS, "team", "opp")
GAME_COLUMNS = ("game_id", "game_date", "home_team", "away_team")

STATS = (
    "targets",
    "receptions",
    "rec_yards",
    "rec_tds",
    "carries",
    "rush_yards",
    "snaps",
    "snap_pct",
    "routes",
)
WINDOW_STATS = (
    "targets",
    "receptions",
    "rec_yards",
    "carries",
    "rush_yards",
    "snap_pct",
    "routes",
)

# A player's rows are ordered by date, with ties broken by position in the feed.
GAME_ORDER = ("game_date", "row_id")

# Join keys between feature rows and the stat rows that provide their labels.
LABEL_KEYS = ("player_id", "game_date")

# Alternative names that feeds use for each canonical column.
ALIASES = {
    "player_name": ("player",),
    "player_id": ("gsis_id",),
    "rec_yards": ("receiving_yards",),
    "rec_tds": ("receiving_tds",),
    "receptions": ("rec",),
    "rush_yards": ("rushing_yards",),
    "carries": ("rush_attempts", "rush_att"),
    "snaps": ("snap_cnt", "snap_count"),
    "snap_pct": ("snap_percent",),
    "routes": ("route", "routes_run"),
}

# Substrings that a column name must contain to match each defense metric.
DEFENSE_METRICS = {
    "opp_def_epa_per_play": ("epa", "def"),
    "opp_yac_allowed": ("yac",),
    "opp_pass_def_rank": ("pass", "rank"),
    "opp_run_def_rank": ("run", "rank"),
}

_CANONICAL = {
    alias: name
    for name in (*SLATE_COLUMNS, *STATS)
    for alias in (name, *ALIASES.get(name, ()))
}


def canonical_name(name: str) -> str:
    """Return the canonical name of a game-log column, ignoring case. Unknown names are unchanged."""
    return _CANONICAL.get(name.lower(), name)


def defense_metric_name(name: str) -> str:
    """Return the last defense metric that matches ``name``, or ``name`` itself if none matches."""
    matches = [
        metric
        for metric, substrings in DEFENSE_METRICS.items()
        if all(substring in name.lower() for substring in substrings)
    ]
    return matches[-1] if matches else name


def rename_all(names: Iterable[str], rename_func: Callable[[str], str]) -> list[str]:
    """Apply ``rename_func`` to every name, raising ``ValueError`` on a case-insensitive collision."""
    original_names: dict[str, str] = {}
    renamed = []
    for name in names:
        new_name = rename_func(name)
        if new_name.lower() in original_names:
            raise ValueError(
                f"Columns {original_names[new_name.lower()]!r} and {name!r} both map to {new_name!r}"
            )
        original_names[new_name.lower()] = name
        renamed.append(new_name)
    return renamed


def require_columns(
    available: Iterable[str], required: Iterable[str], message: str
) -> None:
    """Raise ``ValueError`` with ``message`` and the missing names if any ``required`` column is not ``available``."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{message}: {', '.join(missing)}")


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
