"""Fuzzy matching of client names that are spelled differently but likely refer to the same client.

This is an exact set-similarity join with prefix and length filters (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). With trigrams sorted by ascending frequency, two similar names must share *two*
trigrams in their prefixes (Wang et al., "Can We Beat the Prefix Filtering?", 2012). Only those pairs are compared,
once each, so common suffixes such as "s.r.o." generate no candidates and no true match is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.operators.ids import assign_ids
from ledger_sync.operators.keyed import join_per_key
from ledger_sync.session import checkpoint, materialize

# Names that share a signature are compared in tiles of this size, to spread skewed signatures across tasks.
TILE_SIZE = 500
_TOLERANCE = 1e-9


def find_similar_client_names(ledger: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return all pairs of an issuer's client names with a trigram Jaccard ``similarity`` of at least ``threshold``.

    Names are normalized and deduplicated before comparison, ignoring case, spaces and punctuation but not accents.
    """
    key = ["your_name", "letters"]
    spellings = (
        ledger.select("your_name", F.col("client_name").alias("name"))
        .dropna()
        .distinct()
    )
    spellings = spellings.withColumn(
        "letters", F.regexp_replace(F.lower("name"), r"[^\p{L}\p{Nd}]", "")
    )
    spellings = materialize(spellings.filter("length(letters) >= 3"))
    names = materialize(
        assign_ids(spellings.select(*key).distinct(), key, "name_id").withColumn(
            "grams", _trigram_hashes()
        )
    )

    pairs = _candidates(_build_prefix_signatures(names, threshold), threshold)
    for side in "ab":
        lookup = names.selectExpr(
            "your_name",
            f"name_id id_{side}",
            f"letters letters_{side}",
            f"grams grams_{side}",
        )
        pairs = join_per_key(pairs.drop("your_name"), lookup, [f"id_{side}"])
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    similarity = (overlap / (F.size("grams_a") + F.size("grams_b") - overlap)).alias(
        "similarity"
    )
    pairs = pairs.select("your_name", "letters_a", "letters_b", similarity).filter(
        F.col("similarity") >= threshold
    )

    pairs = pairs.union(
        names.selectExpr(
            "your_name", "letters AS letters_a", "letters AS letters_b", "1D"
        )
    )
    for side in "ab":
        lookup = spellings.selectExpr(
            "your_name", f"letters letters_{side}", f"name {side}"
        )
        pairs = join_per_key(pairs, lookup, ["your_name", f"letters_{side}"])
    return pairs.filter("letters_a != letters_b OR a < b").selectExpr(
        "your_name", "least(a, b) AS name_a", "greatest(a, b) AS name_b", "similarity"
    )


def _trigram_hashes() -> Column:
    """Return a name's distinct trigrams as 64-bit hashes that include the issuer, to prevent cross-issuer matches."""
    trigrams = F.regexp_extract_all("letters", F.lit("(?=(...))."), 1)
    return F.array_distinct(
        F.transform(trigrams, lambda trigram: F.xxhash64("your_name", trigram))
    )


def _build_prefix_signatures(names: DataFrame, threshold: float) -> DataFrame:
    """Return at most one row per name and ``prefix`` trigram, with the number of ``tiles`` for that ``signature``.

    A name has ``size`` trigrams, and a match must contain at least ``needed`` of them. Only trigrams ``shared``
    with another of the issuer's names can contribute, which prunes most names early. Trigrams with identical
    posting lists generate the same candidates, so only the smallest hash is kept.
    """
    grams = names.selectExpr("name_id", "size(grams) AS size", "explode(grams) AS gram")
    prefixes = checkpoint(
        join_per_key(grams, grams.groupBy("gram").count().filter("count > 1"), ["gram"])
        .groupBy("name_id", "size")
        .agg(F.expr("sort_array(collect_list(struct(count, gram))).gram AS shared"))
        .withColumn(
            "needed", F.ceil(F.col("size") * threshold - _TOLERANCE).cast("int")
        )
        .filter("size(shared) >= needed")
        .withColumns(
            {
                "reach": F.size("shared"),
                "prefix": F.expr("slice(shared, 1, size(shared) - needed + 2)"),
            }
        )
        .drop("shared")
    )
    postings = prefixes.withColumn("signature", F.explode("prefix"))
    posting_stats = postings.groupBy("signature").agg(
        F.count("*").alias("names"), F.expr("bit_xor(xxhash64(name_id)) ids")
    )
    signatures = (
        posting_stats.filter("names > 1")
        .groupBy("names", "ids")
        .agg(F.min("signature").alias("signature"))
    )
    tile_counts = materialize(
        signatures.select(
            "signature", F.ceil(F.col("names") / TILE_SIZE).alias("tiles")
        )
    )
    return join_per_key(postings, tile_counts, ["signature"])


def _candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(id_a, id_b)`` pairs that could meet the threshold, each once via its smallest shared signature."""
    left = signatures.withColumn("tile", F.expr("name_id % tiles")).alias("a")
    right = signatures.withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    ).alias("b")
    min_overlap = F.expr("a.size + b.size") * (threshold / (1 + threshold)) - _TOLERANCE
    shared_grams = F.array_intersect("a.prefix", "b.prefix")
    return (
        left.join(right, ["signature", "tile"])
        .filter(
            F.expr("a.name_id < b.name_id")
            & (F.least("a.reach", "b.reach") >= min_overlap)
        )
        .filter(
            (F.size(shared_grams) >= F.expr("least(a.needed, b.needed, 2)"))
            & (F.array_min(shared_grams) == F.col("signature"))
        )
        .selectExpr("a.name_id AS id_a", "b.name_id AS id_b")
    )
