"""Predefined queries over a data folder, each with the signature ``(spark, data_dir) -> DataFrame``.

A data folder contains a camera network's tables under their standard names, such as ``tracks.parquet``. Jobs run by
a query write to a scratch folder; to keep that output, call the job directly with your own output path.

The ``*_sql`` modules provide reference implementations in DuckDB SQL, written for clarity rather than scale.
The tests compare the Spark and DuckDB results.
"""
