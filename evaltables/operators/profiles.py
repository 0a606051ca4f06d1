"""Per-profile settings read from the ``eval_profiles`` table.

The table holds one row per profile (two rows), so its values are read once and turned into
literal lookups keyed by the ``profile`` column; no join with the large tables is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# More profiles than this means the settings table is not the small lookup it should be.
MAX_PROFILES = 64


@dataclass(frozen=True)
class ProfileSettings:
    profile: str
    window_minutes: int
    models_per_row: int
    lag_minutes: int
    task_types: tuple[str, ...]
    eval_model: str
    size_min: int
    size_max: int
    duration_min: int
    duration_max: int
    score_min: float
    score_max: float


def load_settings(profiles: DataFrame) -> dict[str, ProfileSettings]:
    rows = profiles.limit(MAX_PROFILES + 1).collect()
    if len(rows) > MAX_PROFILES:
        raise ValueError(f"eval_profiles holds more than {MAX_PROFILES} rows")
    out = {}
    for r in rows:
        d = r.asDict()
        d["task_types"] = tuple(d["task_types"] or ())
        out[d["profile"]] = ProfileSettings(**d)
    return out


def setting(settings: dict[str, ProfileSettings], field: str, profile: Column | str = "profile") -> Column:
    """The value of ``field`` for each row's profile, as a literal map lookup."""
    pcol = F.col(profile) if isinstance(profile, str) else profile
    pairs = []
    for name, s in settings.items():
        value = getattr(s, field)
        lit = F.array(*[F.lit(v) for v in value]).cast("array<string>") if isinstance(value, tuple) else F.lit(value)
        pairs += [F.lit(name), lit]
    return F.element_at(F.create_map(*pairs), pcol) if pairs else F.lit(None)


def profile_names(settings: dict[str, ProfileSettings]) -> list[str]:
    return list(settings)
