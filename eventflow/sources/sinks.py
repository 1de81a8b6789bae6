"""Plain sinks: console output and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def print_results(df: DataFrame, rows: int = 20) -> StreamingQuery | None:
    """Print results to the console: a batch DataFrame shows its first rows,
    a streaming one starts a console sink printing every micro-batch."""
    if df.isStreaming:
        return df.writeStream.format("console").option("truncate", "false").option("numRows", rows).start()
    df.show(rows, truncate=False)
    return None


def write_lines(lines: DataFrame, path: str, column: str = "value", mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write one text line per row (e.g. exported ride lines); gzip keeps
    the files in the log format the ride readers take."""
    writer = lines.select(column).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
