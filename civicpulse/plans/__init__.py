"""Whole jobs: each reads the input tables from a folder and returns its result DataFrame.

Every public job takes ``(spark, data_dir)`` plus keyword parameters with the
study's defaults; jobs that must write a table write it under a fresh folder
in the session's checkpoint root (see :mod:`civicpulse.session`).
"""
