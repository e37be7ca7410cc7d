"""Batch jobs, grouped by subject area.

Most modules have two layers: composable DataFrame transformations, and jobs of the form
`job(spark, data_dir)` that apply them to the input tables in a directory. Jobs that write
tables also take `out_dir`, which defaults to scratch space.
"""
