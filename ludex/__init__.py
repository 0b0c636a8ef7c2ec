"""Spark jobs for a game-store dataset: ingest, clean, score, explore and recommend.

The library works on three crawled inputs (catalogue dump, user libraries and user
reviews) plus a sentiment lexicon and a stop-word list.  Every job is a lazy
DataFrame plan: functions take DataFrames and return DataFrames, and the job
functions in :mod:`ludex.jobs` read the raw tables from a folder and write their
tables under the shared folder named by ``spark.checkpoint.dir``.
"""

__all__ = ["jobs"]
