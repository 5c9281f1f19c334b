"""The analytics jobs, one module per data domain.

Each job is a function from input DataFrames to a result DataFrame. Next to it,
a ``<job>_at(spark, folder)`` function reads the job's input tables from a folder
of Parquet tables and runs it. Where the result can be stated in plain SQL, a
``<JOB>_SQL`` constant gives it in the DuckDB dialect over the same tables, as an
independent statement of what the job returns.
"""
