"""End-to-end jobs: each takes a session and a landing folder and returns a DataFrame.

SQL files beside the jobs state what some jobs return in DuckDB's dialect
over the landed tables; the test suite compares the two.
"""
