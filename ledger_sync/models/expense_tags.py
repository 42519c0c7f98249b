"""Suggest a tag for an expense from its supplier and the words in its description.

The model is naive Bayes, stored as a table of counts and applied with joins, so it scales to any number of suppliers
and words. Accounts can also define any number of tags, and a common word co-occurs with all of them. Tags are therefore
the leaves of a tree with a fixed branching factor, and each expense follows the most likely branch at each level.
Every training example contributes at every level, and the branching factor bounds the join fan-out per feature.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_sync.functions.casts import to_date
from ledger_sync.operators.current import DOCUMENT_KEY, get_latest_documents
from ledger_sync.operators.ids import assign_ids
from ledger_sync.operators.keyed import join_per_key
from ledger_sync.session import checkpoint

# Pseudo-count added to each feature, distributed according to the tag priors.
SMOOTHING = 1.0
# Branching factor. With at most this many tags, the tree has one level and the model is plain naive Bayes.
BRANCHES = 64
# Sum scores as decimals so that summation order cannot change which tag is selected.
_SCORE_TYPE = "decimal(18,9)"
# Every expense has this feature, so its counts give the tag priors.
_BIAS_FEATURE = ""


def suggest_tags(staged: DataFrame, cutoff: date) -> DataFrame:
    """Train on tagged expenses issued before ``cutoff`` and suggest a tag for every other expense.

    ``confidence`` is the predicted probability of ``suggested_tag``. Expenses with no known features fall back to
    the tag priors. The result is empty if there is no training data.
    """
    input_cols = [
        "tags",
        "issued_on",
        "description",
        "supplier_registration_no",
        "subject_id",
    ]
    words = F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.expr("nvl(description, '')")), F.lit(r"\p{L}+"), 0
        )
    )
    supplier = F.expr(
        "concat('supplier ', coalesce(supplier_registration_no, concat_ws('/', account, subject_id)))"
    )
    features = F.concat(words, F.array(supplier, F.lit(_BIAS_FEATURE)))
    is_training = F.coalesce(
        F.isnotnull("tags") & (to_date("issued_on") < cutoff), F.lit(False)
    )
    expenses = checkpoint(
        get_latest_documents(staged, input_cols).select(
            *DOCUMENT_KEY, "tags", is_training.alias("known"), features.alias("clues")
        )
    )

    # A tag's path is the digits of its rank, least significant first, so the most frequent tags split at the root.
    training_set = expenses.filter("known")
    ranked_tags = assign_ids(
        training_set.groupBy("tags").count(), [F.desc("count"), F.desc("tags")], "rank"
    )
    leaves = ranked_tags.selectExpr("tags", "rank - 1 AS path")
    training_features = join_per_key(training_set, leaves, ["tags"]).select(
        "path", F.explode("clues").alias("clue")
    )

    predictions = expenses.filter("NOT known").selectExpr(
        *DOCUMENT_KEY, "tags", "clues", "0L AS path", "1D AS confidence"
    )
    node_count, tag_count = 1, leaves.count()
    while node_count < tag_count:
        predictions = _predict_next_branch(
            predictions, _branch_weights(training_features, node_count)
        )
        node_count *= BRANCHES
    suggestions = join_per_key(
        predictions, leaves.withColumnRenamed("tags", "suggested_tag"), ["path"]
    )
    return suggestions.select(
        *DOCUMENT_KEY,
        "tags",
        "suggested_tag",
        F.round("confidence", 6).alias("confidence")
    )


def _branch_weights(training_features: DataFrame, node_count: int) -> DataFrame:
    """Compute each feature's log-odds weight per ``path`` and ``branch``, for a level with ``node_count`` nodes."""
    counts = checkpoint(
        training_features.groupBy(
            (F.col("path") % (node_count * BRANCHES)).alias("branch"), "clue"
        ).count()
    )
    branch_sizes = counts.filter(F.col("clue") == _BIAS_FEATURE)
    priors = branch_sizes.select(
        "branch",
        (F.col("count") / branch_sizes.agg(F.sum("count")).first()[0]).alias("prior"),
    )
    feature_weight = F.log1p(F.col("count") / (SMOOTHING * F.col("prior")))
    weight = F.when(F.col("clue") == _BIAS_FEATURE, F.log("prior")).otherwise(
        feature_weight
    )
    return join_per_key(counts, priors, ["branch"]).select(
        (F.col("branch") % node_count).alias("path"),
        "clue",
        "branch",
        weight.cast(_SCORE_TYPE).alias("weight"),
    )


def _predict_next_branch(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Extend each expense's ``path`` by the most likely branch and multiply ``confidence`` by its probability."""
    features = predictions.select(
        *DOCUMENT_KEY, "path", F.explode("clues").alias("clue")
    )
    scores = join_per_key(features, weights, ["path", "clue"]).groupBy(
        *DOCUMENT_KEY, "branch"
    )
    best_branches = (
        scores.agg(F.sum("weight").alias("score"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr("max_by(branch, struct(score, -branch)) AS path"),
            F.expr("sort_array(collect_list(score), false) AS scores"),
        )
    )
    confidence = F.expr(
        "confidence / aggregate(scores, 0D, (odds, score) -> odds + exp(score - scores[0]))"
    )
    return (
        join_per_key(predictions.drop("path"), best_branches, DOCUMENT_KEY)
        .withColumn("confidence", confidence)
        .drop("scores")
    )
