"""Complete jobs and reports.

Each public function takes a session and the folder holding the stored
tables (one ``{name}.parquet`` per table) and returns a DataFrame. Jobs that
write tables take an output folder, or use one below the session's shared
``spark.checkpoint.dir`` when called with the folder of tables only.
"""
