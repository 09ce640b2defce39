"""Human-readable formatting for numbers and durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.functions.numeric import ColumnOrName, as_column


def format_mmss(seconds: ColumnOrName) -> Column:
    """Format seconds as ``mm:ss``. Minutes do not roll over into hours, so 6000 seconds becomes 100:00."""
    secs = as_column(seconds)
    return F.when(
        secs.isNotNull(),
        F.format_string("%02d:%02d", F.floor(secs / 60), F.floor(F.pmod(secs, 60))),
    )


def format_metric(value: ColumnOrName, digits: int) -> Column:
    """Format a number to ``digits`` decimal places, rounding its exact binary value half to even.

    The JVM rounds the shortest decimal representation instead, which turns 2.675 (stored as 2.67499...) into 2.68.
    Scaling can produce a false tie, so the multiplication's rounding error is recovered and used as the tiebreaker.
    """
    number = as_column(value).cast("double")
    scale = float(10**digits)
    scaled = number * scale
    leading_bits = number.cast("float").cast("double")
    rounding_error = (leading_bits * scale - scaled) + (number - leading_bits) * scale
    is_false_tie = (F.abs(scaled % 1) == 0.5) & (rounding_error != 0)
    rounded = F.rint(
        F.when(is_false_tie, scaled + F.signum(rounding_error) / 4).otherwise(scaled)
    )
    return F.when(number.isNotNull(), F.format_string(f"%.{digits}f", rounded / scale))
