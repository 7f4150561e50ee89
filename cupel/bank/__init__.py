"""A retail bank data platform built on Cupel: feeds, loads, audits, reports and models.

A job is a function that takes a SparkSession and the directory of the bank's Parquet exports, and
returns a DataFrame. Two optional arguments have the same meaning in every job that accepts them:

``workspace``: where the job writes its output. Defaults to a new workspace on shared storage.
``silver``: the database populated by the daily load. By default, silver rows are computed from the exports.
"""
