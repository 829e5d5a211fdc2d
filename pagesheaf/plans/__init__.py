"""The named queries. Each takes a session and the folder of its input tables and returns a DataFrame.

Queries that write tables take an ``output_dir`` for the database they keep; without one they use a new
scratch folder. Input tables are never changed.
"""
