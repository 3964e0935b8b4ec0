"""One function per query, from a source folder to a DataFrame, with the reference
SQL that states each result beside it, and the report jobs that write CSV reports.

Every query function has the signature ``(spark, source_dir, fmt="parquet")``.
"""
