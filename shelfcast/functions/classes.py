"""Business classifications by revenue share (ABC), demand variability (XYZ) and price elasticity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, when

# Inclusive upper bounds on cumulative revenue share for classes A and B.
A_SHARE, B_SHARE = 0.80, 0.95
# Exclusive upper bounds on the coefficient of variation for classes X and Y.
X_COV, Y_COV = 0.5, 1.0
# Round values before comparing them with a threshold, so floating-point noise cannot change the class.
THRESHOLD_DECIMALS = 9

ELASTICITY_LABELS = ["elastic", "moderate", "inelastic", "positive_or_invalid"]
# Inclusive upper bound on elasticity for each label except the last.
ELASTICITY_THRESHOLDS = [-1.0, -0.2, 0.1]


def abc_class(share: Column) -> Column:
    share = F.round(share, THRESHOLD_DECIMALS)
    return when(share <= A_SHARE, "A").when(share <= B_SHARE, "B").otherwise("C")


def xyz_class(cov: Column) -> Column:
    cov = F.round(cov, THRESHOLD_DECIMALS)
    return when(cov < X_COV, "X").when(cov < Y_COV, "Y").otherwise("Z")


def elasticity_label(elasticity: Column) -> Column:
    label_index = sum(
        (elasticity > threshold).cast("int") for threshold in ELASTICITY_THRESHOLDS
    )
    return get(lit(ELASTICITY_LABELS), label_index)
