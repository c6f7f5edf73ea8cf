"""End-to-end jobs. Each takes ``(spark, tables_dir)`` (the folder holding the stored tables as
``<name>.parquet``), optional parameters and output folders, and returns a DataFrame. Jobs that
write files put them under a fresh folder of the shared checkpoint root unless given a path."""
