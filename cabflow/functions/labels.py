"""Payment-type labels.

The reports name payment codes in four styles.  Codes 1 to 4 always carry the
same names; styles differ only for other codes and for the bare-code style.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of payment codes 1-4 in the trip files.
PAYMENT_NAMES = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}

STYLES = ("a", "b", "c", "d")


def payment_label(code: Column | str, style: str = "a") -> Column:
    """Label a numeric payment code.

    a: other codes are ``Unknown``.  b: code 5 is ``Unknown``, other codes
    ``Type <code>``.  c: other codes are ``Type <code>``.  d: no names, the code
    as decimal text.  A NULL code is ``Unknown`` in every style.
    """
    c = F.col(code) if isinstance(code, str) else code
    text = c.cast("bigint").cast("string")
    if style == "d":
        return F.coalesce(text, F.lit("Unknown"))
    if style == "a":
        other = F.lit("Unknown")
    elif style == "b":
        other = F.when(c == 5, F.lit("Unknown")).otherwise(F.concat(F.lit("Type "), text))
    elif style == "c":
        other = F.concat(F.lit("Type "), text)
    else:
        raise ValueError(f"unknown label style {style!r}; use one of {STYLES}")
    expr = F.when(c.isNull(), F.lit("Unknown"))
    for num, name in PAYMENT_NAMES.items():
        expr = expr.when(c == num, F.lit(name))
    return expr.otherwise(other)


def text_or_unknown(c: Column | str) -> Column:
    """A stored text code with NULL shown as ``Unknown``; other text unchanged."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(x, F.lit("Unknown"))
