"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the tables described in :mod:`cabflow.sources.tables`.  The
``*_SQL`` constants beside some jobs state the same result in plain SQL over
those tables (registered as views under their names); the tests compare the
two.
"""
