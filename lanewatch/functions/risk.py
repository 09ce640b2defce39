"""Column expressions that map predicted probabilities to risk levels and class labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.functions.numeric import ColumnOrName, as_column

# Inclusive probability thresholds for rating a window Medium or High.
MEDIUM_RISK = 0.4
HIGH_RISK = 0.8


def classify_risk(probability: ColumnOrName) -> Column:
    """Classify a probability as Low, Medium or High. NaN maps to Low; null (an unscored window) stays null."""
    score = F.nanvl(probability, F.lit(0.0))
    return (
        F.when(score >= HIGH_RISK, "High")
        .when(score >= MEDIUM_RISK, "Medium")
        .when(score.isNotNull(), "Low")
    )


def predict_label(probability: ColumnOrName) -> Column:
    """Return the more probable binary label. A probability of exactly 0.5 maps to 0."""
    return (as_column(probability) > 0.5).cast("int")
