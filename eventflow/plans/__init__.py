"""Named end-to-end jobs. Each takes ``(spark, folder)`` - a folder of Parquet
input tables named after their content (``ride_log.parquet``, ...) - and
returns the job's result as a DataFrame. Most are lazy; a few first fetch a
handful of scalars (time bounds, a sample-based block size), checkpoint their
parsed input, or run a streaming query until it has caught up."""
