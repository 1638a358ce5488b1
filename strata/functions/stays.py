"""Stay-length labels for bookings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.casts import as_col

# Labels in order of stay length.
SHORT_STAY, MID_STAY, LONG_STAY = "Short Stay", "Mid Stay", "Long Stay"


def stay_bucket(nights: Column | str) -> Column:
    """Fewer than 5 nights (zero and negatives too) is short, 5 to 10 is mid,
    anything else, NULL included, is long."""
    n = as_col(nights)
    return (F.when(n < 5, F.lit(SHORT_STAY))
            .when(n <= 10, F.lit(MID_STAY))
            .otherwise(F.lit(LONG_STAY)))
