"""Prediction targets and their model families."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase

REGRESSION = "regression"
POISSON = "poisson"
CLASSIFICATION = "classification"
FAMILIES = (REGRESSION, POISSON, CLASSIFICATION)

DEFAULT_TARGETS = ("rec_yards", "receptions", "targets")

# Glob patterns that map lowercase target names to a model family. The first match wins.
FAMILY_PATTERNS = (
    (REGRESSION, ("*yards*",)),
    (
        POISSON,
        ("receptions", "targets", "carries", "rush_attempts", "*td*", "*touchdown*"),
    ),
    (CLASSIFICATION, ("is_*", "has_*")),
    (REGRESSION, ("*",)),
)


def infer_family(target: str) -> str:
    """Infer the model family from the target name."""
    name = target.lower()
    return next(
        family
        for family, patterns in FAMILY_PATTERNS
        if any(fnmatchcase(name, pattern) for pattern in patterns)
    )


@dataclass(frozen=True)
class Target:
    """A stat to predict. Unless specified, the family is inferred from the name and the default features are used."""

    name: str
    family: str | None = None
    features: tuple[str, ...] | None = None


def split_targets(targets: Iterable[str | Target]) -> list[str | Target]:
    """Split comma-separated target names, given either as a single string or as items of an iterable."""
    parsed = []
    for entry in [targets] if isinstance(targets, str) else targets:
        parsed += (
            filter(None, map(str.strip, entry.split(",")))
            if isinstance(entry, str)
            else [entry]
        )
    return parsed


def resolve_targets(
    targets: Iterable[str | Target], default_features: Sequence[str]
) -> list[Target]:
    """Return the targets with defaults applied for any missing family or features."""
    resolved = []
    for entry in split_targets(targets):
        target = Target(entry) if isinstance(entry, str) else entry
        family = target.family or infer_family(target.name)
        if family not in FAMILIES:
            raise ValueError(
                f"Unknown model family {family!r}; choose from {', '.join(FAMILIES)}"
            )
        resolved.append(
            replace(
                target,
                family=family,
                features=tuple(target.features or default_features),
            )
        )
    return resolved


@dataclass(frozen=True)
class FitSpec:
    """One model to fit: a resolved target and a SQL predicate that selects its training examples."""

    target: Target
    where: str = "true"
