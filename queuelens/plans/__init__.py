"""Analyses implemented as DataFrame transformations.

Each has a `run_<name>(spark, data_dir)` entry point that applies it to the tables in a data directory.
`sql/` contains plain SQL reference implementations that are not optimised for scale; the tests compare the two.
"""
