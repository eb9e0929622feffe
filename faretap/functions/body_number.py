"""Bus body numbers to one canonical spelling.

Depot staff and readers type the number painted on a bus in many ways
(``TRV 15``, ``trv_015A``, `` TRV15-B``, ``15trv``).  The canonical form is up
to three letters, a dash and the digits zero-padded to at least three:
``TRV-015``.  The rule:

1. null stays null;
2. upper-case the text and strip Unicode white space at both ends;
3. take the first run of ``A-Z`` letters and, independently, the first run of
   Unicode decimal digits;
4. if both exist return ``letters[:3] + '-' + digits`` padded on the left with
   zeros to at least three digits, else return the stripped text of step 2.

Digits are never cut: ``KLG4590`` gives ``KLG-4590`` and ``BRT0015`` keeps its
leading zeros as ``BRT-0015``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_LETTERS = r"[A-Z]+"
_DIGITS = r"\p{Nd}+"


def normalise_body_number(col: Column | str) -> Column:
    """Canonical ``LETTERS-DIGITS`` body number, as a native expression."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.upper(c), _EDGE_SPACE, "")
    letters = F.regexp_extract(text, _LETTERS, 0)
    digits = F.regexp_extract(text, _DIGITS, 0)
    width = F.greatest(F.lit(3), F.length(digits))
    canonical = F.concat(F.substring(letters, 1, 3), F.lit("-"), F.lpad(digits, width, "0"))
    both = (F.length(letters) > 0) & (F.length(digits) > 0)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(both, canonical).otherwise(text)
