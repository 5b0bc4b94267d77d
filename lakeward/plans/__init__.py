"""Jobs over a dataset folder: each function takes (spark, tables_dir, **params) and
returns the job's result DataFrame."""
