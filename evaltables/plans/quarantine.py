"""Validate staged rows, load the passing ones and quarantine the failing ones with reasons.

The rules run once per row; the flagged rows are checkpointed so the two writes (results table
and quarantine table) read the materialised flags instead of parsing the payloads twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.checks import quarantine_flags
from ..operators.profiles import ProfileSettings
from ..session import checkpoint_root
from ..sources.tables import STAGED_SCHEMA
from .store import append_evals

STAGED_COLUMNS = [c.split()[0] for c in STAGED_SCHEMA.split(", ")]
QUARANTINE_COLUMNS = ["profile", "batch_id", "suite_id", "test_set_from", "type", "reasons"]


def quarantine(staged: DataFrame, settings: dict[str, ProfileSettings], pool: DataFrame,
               results_locations: dict[str, str], quarantine_location: str) -> DataFrame:
    """Appends passing rows to each profile's results table, writes failing rows to quarantine.

    Returns the quarantine rows (one per failing input row, repeats included).
    """
    checkpoint_root(staged.sparkSession)
    flagged = quarantine_flags(staged, settings, pool).checkpoint(eager=True)
    passing = flagged.where(F.size("reasons") == 0)
    for profile, location in results_locations.items():
        append_evals(passing.where(F.col("profile") == profile).select(*STAGED_COLUMNS), location)
    failing = flagged.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS)
    failing.write.mode("append").parquet(quarantine_location)
    return failing
