"""Batch jobs: each takes DataFrames (or a session and a tables folder) and
returns a DataFrame, leaving execution to the caller."""
