"""Sync settings, validated before any data is read."""

from __future__ import annotations

from dataclasses import dataclass, field

from muster.schemas import ENTITIES, FALLBACK_BRANCH_ID, FALLBACK_CITY_ID

STOP, QUARANTINE = "stop", "quarantine"
COMPARISONS = ("case_insensitive", "case_sensitive", "accent_insensitive")
CASE_INSENSITIVE, CASE_SENSITIVE, ACCENT_INSENSITIVE = COMPARISONS


class SettingsError(ValueError):
    """A setting is missing, has the wrong type or is out of range."""


@dataclass(frozen=True)
class CommitPolicy:
    """Error handling policy for rejected records.

    With ``stop``, the record's batch is rolled back and the rest of its feed is skipped for that cycle. With
    ``quarantine``, the record is quarantined and all other records are committed.
    """

    on_error: str = STOP
    batch_size: int = 1000

    def __post_init__(self) -> None:
        _require(
            self.on_error in (STOP, QUARANTINE),
            "on_error",
            f"{STOP!r} or {QUARANTINE!r}",
            self.on_error,
        )
        _require(
            _is_positive_int(self.batch_size),
            "batch_size",
            "a positive integer",
            self.batch_size,
        )


@dataclass(frozen=True)
class Target:
    """Settings for the system that owns the master tables: its collation and fallback branch and city IDs.

    All comparison modes ignore trailing spaces. ``accent_insensitive`` ignores case as well as accents.
    """

    comparison: str = CASE_INSENSITIVE
    fallback_branch_id: int = FALLBACK_BRANCH_ID
    fallback_city_id: int = FALLBACK_CITY_ID

    def __post_init__(self) -> None:
        _require(
            self.comparison in COMPARISONS,
            "comparison",
            f"one of {COMPARISONS}",
            self.comparison,
        )
        for name in ("fallback_branch_id", "fallback_city_id"):
            _require(
                type(getattr(self, name)) is int,
                name,
                "an integer",
                getattr(self, name),
            )


@dataclass(frozen=True)
class SyncSettings:
    """Sync configuration: input and output directories, and the entities to process.

    The daemon polls every ``interval_seconds``. A process that commits per cycle retains the latest ``copies_kept``
    versions of each master table, counting only the versions it wrote itself.
    """

    data_dir: str
    out_dir: str
    entities: tuple[str, ...] = ENTITIES
    policy: CommitPolicy = field(default_factory=CommitPolicy)
    interval_seconds: int = 300
    target: Target = field(default_factory=Target)
    copies_kept: int = 3

    def __post_init__(self) -> None:
        for name, folder in (("data_dir", self.data_dir), ("out_dir", self.out_dir)):
            _require(
                isinstance(folder, str) and folder.strip() != "",
                name,
                "a folder path",
                folder,
            )
        has_entities = (
            isinstance(self.entities, (tuple, list)) and len(self.entities) > 0
        )
        entities_valid = has_entities and all(
            entity in ENTITIES for entity in self.entities
        )
        _require(
            entities_valid, "entities", f"one or more of {ENTITIES}", self.entities
        )
        _require(
            isinstance(self.policy, CommitPolicy),
            "policy",
            "a CommitPolicy",
            self.policy,
        )
        _require(isinstance(self.target, Target), "target", "a Target", self.target)
        for name in ("interval_seconds", "copies_kept"):
            _require(
                _is_positive_int(getattr(self, name)),
                name,
                "a positive integer",
                getattr(self, name),
            )


def _is_positive_int(value: object) -> bool:
    return type(value) is int and value > 0


def _require(condition: bool, name: str, expected: str, actual: object) -> None:
    if not condition:
        raise SettingsError(f"{name} must be {expected}, not {actual!r}")
