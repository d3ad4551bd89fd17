"""Runnable jobs and reports.

Each takes a SparkSession and the input table directory and returns a DataFrame. ``output_dir`` is
where a job writes its tables and looks for upstream outputs. If it is omitted, the job computes its
dependencies from the inputs and writes to the session's shared scratch space.

Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL, used by the tests.
"""
