"""Flag texts to booleans.

Raw flags arrive as text in many notations (``True``, ``false``, ``FALSE``,
``1``, ``0.0``, blank, null).  A flag reads false only when it says false:
the word ``false`` in any case, or a number equal to zero.  Everything else,
including null, blank and unknown words, reads true.  This is the truthiness
rule of the daily reports, where a missing direction counts as
an entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Spark's own cast would also accept suffixes such as
# ``0d``, which are not numbers in the flag notation.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_flag(col: Column | str, strict: bool = False) -> Column:
    """Read a flag text as a boolean; null and unknown text read true.

    With ``strict=True`` text that is neither a boolean word nor a number
    raises an error instead of reading true.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(c.cast("string"), _EDGE_SPACE, "")
    is_number = s.rlike(_NUMBER)
    is_false = (F.lower(s) == F.lit("false")) | (
        is_number & (s.cast("double") == F.lit(0.0))
    )
    out = F.when(c.isNull(), F.lit(True)).when(is_false, F.lit(False))
    if strict:
        known = is_number | F.lower(s).isin("true", "false")
        out = out.when(known, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unreadable flag text: "), s))
        )
    else:
        out = out.otherwise(F.lit(True))
    return out
