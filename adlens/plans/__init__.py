"""End-to-end jobs over a folder of named Parquet tables.

Each job takes the session and the folder holding the input tables, runs the operators,
writes what the job is meant to write under the session's work folder, and returns the
result as a DataFrame.
"""
