"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)`.

Queries never modify their input. Those that write output use a new directory under
`spark.checkpoint.dir`; to choose the output path, call the functions in `tallyweir.jobs`.
"""
