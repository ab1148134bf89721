"""Batch jobs. Each writes exports or reports to an output directory and returns its main table as written.

If ``output_dir`` is omitted, it defaults to a new directory under ``spark.checkpoint.dir``.
"""
