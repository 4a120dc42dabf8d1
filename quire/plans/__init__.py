"""Batch jobs: each reads the workload's tables from a root folder and composes operators.

Every job takes ``(spark, root)`` plus keyword parameters and returns a
DataFrame; jobs with side effects also write their tables under an output
folder (by default a fresh folder under the session's checkpoint root).
"""
