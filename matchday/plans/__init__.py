"""Named warehouse queries: functions of ``(spark, tables_dir)``.

Each query reads the landed tables under ``tables_dir`` (one Parquet file
or folder per table, named after the table) and returns a DataFrame.
"""
