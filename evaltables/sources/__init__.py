"""Readers for the staged result tables, the raw judge scores and the settings tables (profiles, model pool, suites)."""

from .tables import (
    PROFILE_SCHEMA,
    POOL_SCHEMA,
    PROFILES,
    SCORES_SCHEMA,
    STAGED_SCHEMA,
    SUITES_SCHEMA,
    TableFolder,
    read_pool,
    read_profiles,
    read_scores,
    read_staged,
    read_staged_both,
    read_suites,
)
