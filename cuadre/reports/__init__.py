"""Business reports, one package per line of business.

Each report is a DataFrame transformation, followed by a job that reads its input tables and writes
any output tables. The ``.sql`` file named after a job contains the equivalent DuckDB query, and the
tests compare the two results.
"""
