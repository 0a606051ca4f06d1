"""Spark-native tables, reports, checks and models for model-evaluation results.

Evaluation suites score models on task types in fixed time windows. Two result profiles share
one row shape: ``current`` (hourly windows, the one model in use) and ``challenge`` (six-hour
windows, several models compared, one winner picked by a fixed tie-break rule). Judge models also
emit raw per-item scores. Every public function here takes and returns Spark DataFrames, so the
work runs on executors at any data size.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
