"""The housing analyses, one function per job. Each job takes ``(spark, base)`` where ``base`` is the
folder holding the input tables as ``<name>.parquet``, and returns a DataFrame."""
