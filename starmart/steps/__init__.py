"""Individual load and report steps, each runnable on its own against a folder of Parquet exports.

Use them to inspect intermediate results when debugging an unexpected metric.
"""
