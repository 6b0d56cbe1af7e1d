"""Performance bands: how far a speed lies from its category mean."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacekit.functions.util import as_col

# Band labels, from fastest to slowest relative to the category mean.
EXCEPTIONAL = "Exceptional"
ABOVE_AVERAGE = "Above Average"
AVERAGE = "Average"
BELOW_AVERAGE = "Below Average"
NEEDS_IMPROVEMENT = "Needs Improvement"


def performance_band(diff, inner: float = 1.0, outer: float = 2.0) -> Column:
    """Label a speed difference from the category mean.

    The bands start at falling thresholds: more than ``outer``, then at least
    ``inner``, -``inner`` and -``outer``. Lower or missing differences get the last label.
    """
    d = as_col(diff)
    band = F.when(d > outer, EXCEPTIONAL)
    for least, label in ((inner, ABOVE_AVERAGE), (-inner, AVERAGE), (-outer, BELOW_AVERAGE)):
        band = band.when(d >= least, label)
    return band.otherwise(NEEDS_IMPROVEMENT)
