"""Predefined queries that run each job on the tables of a data folder with the preset settings.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write files use
``output`` if it is given, and otherwise a session-scoped temporary folder.
"""
