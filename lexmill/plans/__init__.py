"""Predefined queries over a data directory containing one Parquet table per input.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. A plan that runs a job passes it
scratch directories and returns the job's stored output. Each module's ``*_sql`` counterpart
provides an independent reference implementation in DuckDB SQL for the tests to compare against.
"""
