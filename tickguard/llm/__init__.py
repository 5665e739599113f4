"""Preparation of training text for language models: scoring, filtering, deduplication, mixing and encoding.

Every operator takes DataFrames and returns DataFrames, keeps no state between
calls and reads whole texts. Intermediate tables go below
``spark.checkpoint.dir``, which on a cluster is a folder that all executors share.
"""
