"""Batch jobs that write files or update tables.

Each job takes an input DataFrame and an `output` folder. A matching `run_<name>(spark, data_dir, output)`
entry point runs it on the tables in `data_dir`. If `output` is omitted, results go to a scratch folder
that exists for the lifetime of the application.
"""
