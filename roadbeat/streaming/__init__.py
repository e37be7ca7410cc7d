"""Structured Streaming jobs.

Each `*_writer` function returns a `DataStreamWriter` that needs only a trigger, so it can run
continuously or on a schedule with `runner.run_available_now`. Jobs with the signature
`job(spark, data_dir, out_dir)` process an input table's files incrementally. They stop once they
have caught up; when restarted with the same `out_dir`, they resume with newly added files.

Corrections arrive months late and must still be applied, so no stream drops rows by watermark.
Spark's state store holds only state bounded by the result size, such as one row per site. State
that grows over time is kept in tables, where a batch reads and rewrites only affected partitions.
"""
