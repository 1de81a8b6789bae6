"""eventflow: event-stream analytics on Spark DataFrames.

The library turns raw taxi-ride logs, signal messages, time-series write logs
and text lines into typed tables and windowed results. Every operator is a
function from DataFrame to DataFrame built from Spark SQL expressions, so the
same code serves batch tables and Structured Streaming queries, and Catalyst
plans, pushes down and parallelises the work.

Packages:

* ``functions`` - Column expressions (grid geometry, trip features, line codecs).
* ``sources``   - readers and writers (log lines, topic records, series, text).
* ``operators`` - DataFrame transformations (cleansing, window counts, models).
* ``plans``     - named end-to-end jobs over a folder of input tables.
* ``streaming`` - the continuous forms of the jobs, with checkpoints.
"""

__version__ = "0.1.0"
