"""Jobs over a deployment's landed tables.

Each function takes a session and the base folder that holds the tables (one
Parquet dataset per table, ``{base}/{name}.parquet``) and returns a DataFrame.
"""
