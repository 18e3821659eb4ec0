"""Rounding rules of the scores.

Two roundings are in use and neither is Spark's ``round`` (half up) or ``bround``
(half even on the decimal form of the double):

* shares and per-platform scores: ``rint(100 * x) / 100``, halves to even on the
  double ``100 * x``;
* confidences and the global score: the decimal nearest to the exact binary value
  of the double, exact halves to even. ``format_number`` formats with that rule.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_rint(x: Column, places: int = 2) -> Column:
    """Round through ``rint(x * 10^p) / 10^p`` in double precision."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_exact(x: Column, places: int) -> Column:
    """Round to the decimal nearest the exact value of the double, halves to even."""
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(text.cast("double"))
