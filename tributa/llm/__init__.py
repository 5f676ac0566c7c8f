"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames and names only the columns it needs; other columns are
ignored. ``jobs`` holds one function of (session, folder of tables) per operator.
"""
