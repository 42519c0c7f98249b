"""Predict the probability that a newly issued invoice will be paid late."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.models.payments import get_dated_invoices, with_smoothed_client_means
from ledger_sync.operators.current import DOCUMENT_KEY
from ledger_sync.session import checkpoint

CATEGORICAL_FEATURES = ("document_type", "payment_method")
NUMERIC_FEATURES = ("terms", "size", "client_lateness", "client_slowness")
# Number of hash buckets. Each categorical value is hashed to one of them.
NUM_FEATURES = 1 << 16


def predict_late_payment(staged: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``p_late`` for each invoice issued on or after ``cutoff``, with the actual ``late`` outcome if known.

    A logistic regression is trained on invoices issued and paid before the cutoff. It uses only features available
    at issue time: the terms, amount, type and payment method, and the client's payment history before the cutoff.
    """
    invoices = _labelled_invoices(staged, cutoff)
    late_rate, mean_slowness = invoices.agg(F.avg("label"), F.avg("slowness")).first()
    if late_rate in (None, 0.0, 1.0):
        baseline = F.lit(0.5 if late_rate is None else late_rate)
        return invoices.filter("label IS NULL").select(
            *DOCUMENT_KEY, "late", baseline.alias("p_late")
        )

    with_history = with_smoothed_client_means(
        invoices,
        client_lateness=F.col("label") - late_rate,
        client_slowness=F.col("slowness") - mean_slowness,
    )
    hasher = FeatureHasher(
        inputCols=[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=NUM_FEATURES,
    )
    encoded = hasher.transform(with_history)
    # Disable standardization so that regularization shrinks the weights of rare values towards zero.
    regression = LogisticRegression(
        regParam=0.001, standardization=False, tol=1e-5, family="binomial"
    )
    predictions = regression.fit(encoded.filter("label IS NOT NULL")).transform(
        encoded.filter("label IS NULL")
    )
    return predictions.select(
        *DOCUMENT_KEY, "late", vector_to_array(F.col("probability"))[1].alias("p_late")
    )


def _labelled_invoices(staged: DataFrame, cutoff: date) -> DataFrame:
    """Return the training invoices, which have ``label`` and ``slowness`` set, and the invoices to score."""
    is_training = (F.col("issued_on") < cutoff) & (F.col("paid_on") < cutoff)
    is_late = F.col("paid_on") > F.col("due_on")
    log_terms = F.expr("log1p(greatest(datediff(due_on, issued_on), 0))")
    slowness = F.expr("log1p(greatest(datediff(paid_on, issued_on), 0))") - log_terms
    return checkpoint(
        get_dated_invoices(staged)
        .filter(is_training | (F.col("issued_on") >= cutoff))
        .select(
            *DOCUMENT_KEY,
            *CATEGORICAL_FEATURES,
            "client",
            is_late.alias("late"),
            log_terms.alias("terms"),
            F.expr("log1p(abs(double(zeroifnull(native_total)))) AS size"),
            F.when(is_training, is_late.cast("double")).alias("label"),
            F.when(is_training, slowness).alias("slowness"),
        )
    )
