"""Amount distribution statistics, used to set review thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of each estimate is at most 1 / QUANTILE_ACCURACY of the month's row count.
QUANTILE_ACCURACY = 2000


def estimate_monthly_quantiles(ledger: DataFrame) -> DataFrame:
    """Return the count, exact minimum and maximum, and approximate quantiles of each month's subtotals.

    The sketch operates on doubles, so a second scan recovers the original decimal subtotal for each estimate.
    Neither scan shuffles input rows, and the broadcast table has one row per calendar month.
    """
    amounts = ledger.select(
        F.trunc("issued_on", "month").alias("month"), "subtotal"
    ).dropna()
    subtotal_double = F.col("subtotal").cast("double")
    estimates = amounts.groupBy("month").agg(
        F.percentile_approx(
            subtotal_double, list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates")
    )
    decimal_quantiles = (
        F.min(
            F.when(subtotal_double == F.col("estimates")[index], F.col("subtotal"))
        ).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        amounts.join(F.broadcast(estimates), "month")
        .groupBy("month")
        .agg(
            F.count("*").alias("n"),
            F.min("subtotal").alias("smallest"),
            F.max("subtotal").alias("largest"),
            *decimal_quantiles
        )
    )
