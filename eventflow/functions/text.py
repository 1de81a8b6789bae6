"""Word splitting for text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and underscores; anything else
# (punctuation, blanks, and every non-ASCII character) separates words.
WORD_SEPARATORS = "[^A-Za-z0-9_]+"


def tokens(line: Column) -> Column:
    """Lower-case the line (full Unicode case mapping, locale-independent) and
    split it into words; empty pieces are dropped.

    Lowering happens before splitting, so letters that lower-case to ASCII
    (the Kelvin sign, dotted capital I) join words while other non-ASCII
    letters break them: ``café`` gives ``caf``. Spark lower-cases with ICU's
    root-locale mappings (``spark.sql.icu.caseMappings.enabled``, on by
    default), so the result does not depend on the JVM's locale."""
    pieces = F.split(F.lower(line), WORD_SEPARATORS, -1)
    return F.filter(pieces, lambda w: w != "")
