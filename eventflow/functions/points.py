"""Text form of signal points, ``(epoch_millis,value)``, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow.functions.ridelines import INTEGER_PATTERN, NUMBER

# Largest epoch-millisecond value a Spark timestamp (microseconds) can hold.
MAX_TIMESTAMP_MILLIS = 9223372036854775

# A number, NaN or Infinity, each with an optional sign.
VALUE_PATTERN = rf"^({NUMBER}|[+-]?(NaN|Infinity))\z"


def parse_point(text: Column) -> Column:
    """Decode ``(millis,value)`` into a struct ``(ts, value)``, null when it
    does not decode.

    With ``c`` the first comma and ``p`` the first ``)``, both must exist with
    ``c < p``. The characters from the second one up to ``c`` must be a
    decimal 64-bit integer (the first character is skipped, whatever it is);
    the characters between ``c`` and ``p`` a decimal number, ``NaN`` or
    ``Infinity``, each with an optional sign.
    """
    comma = F.instr(text, ",")
    paren = F.instr(text, ")")
    ms_text = F.substring(text, F.lit(2), comma - F.lit(2))
    value_text = F.substring(text, comma + F.lit(1), paren - comma - F.lit(1))
    ms = ms_text.try_cast("bigint")
    ok = (
        text.isNotNull()
        & (comma > 0)
        & (paren > comma)
        & (comma >= 3)
        & ms_text.rlike(INTEGER_PATTERN)
        & ms.isNotNull()
        & ms.between(-MAX_TIMESTAMP_MILLIS, MAX_TIMESTAMP_MILLIS)
        & value_text.rlike(VALUE_PATTERN)
    )
    return F.when(
        F.coalesce(ok, F.lit(False)),
        F.struct(
            F.timestamp_millis(ms).alias("ts"),
            value_text.try_cast("double").alias("value"),
        ),
    )


def format_point(ts: Column | str = "ts", value: Column | str = "value") -> Column:
    """``(epoch_millis,value)`` with the value as the shortest decimal that
    reads back as the same double."""
    ts_c = F.col(ts) if isinstance(ts, str) else ts
    v_c = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("("), F.unix_millis(ts_c).cast("string"), F.lit(","), v_c.cast("string"), F.lit(")"))
