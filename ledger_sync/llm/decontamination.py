"""Detect benchmark contamination in documents with SimHash, using only built-in DataFrame functions.

1. Compute a 64-bit SimHash, the bitwise majority of the word hashes (Charikar, 2002), for every sliding window of
   words. The window size is the item length, rounded down to one of a few fixed widths.
2. Split each fingerprint into ``radius + 1`` blocks. Fingerprints within Hamming distance ``radius`` share at least
   one block, so an equi-join on blocks finds every such pair (Norouzi et al., "Fast Search in Hamming Space with
   Multi-Index Hashing", 2012).
3. Align each candidate with its item and verify it. Similarity is the fraction of the item's shingles contained in
   the passage, weighted by inverse item frequency.

Items are also indexed at smaller widths, down to the run of words that an edited copy must keep intact to reach the
threshold. The corpus is never shuffled; only candidate passages are.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.llm import corpus
from ledger_sync.operators.keyed import join_per_key, union_all
from ledger_sync.session import materialize

SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"

# Window widths in words. All are odd so that the bitwise majority vote cannot tie.
WIDTHS = (1, 3, 5, 7, 9, 11, 19, 27, 39)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the contamination search.

    ``index_rows`` limits the broadcast size: a larger index is searched sequentially in chunks of about that many rows.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    radius: int = 3
    index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 1 <= self.radius < 32):
            raise ValueError(
                "the threshold must be a share above 0, and the radius from 1 to 31 bits"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the best-matching passage for each document and each benchmark item (``item_id``, ``text``) found in it.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``similarity``, ``first_word`` (the passage's
    zero-based word offset) and ``passage``. Matching ignores case, punctuation and whitespace. Items shorter than a
    shingle must match exactly, and items with no words never match. Duplicate rows and items are reported once.
    """
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
    )
    items = materialize(items.withColumn("item", F.xxhash64("item_id", "words")))
    candidates = _candidates(
        docs.select(*corpus.row_key(), _words().alias("words")), items, config
    )

    passages = join_per_key(
        candidates, _weighted_shingles(items, config.shingle_words), ["item"]
    )
    passages = passages.withColumn("words", F.split("passage", " "))
    shared_shingles = F.array_intersect(
        F.map_keys("weights"), _shingles(config.shingle_words)
    )
    weight = F.aggregate(
        shared_shingles,
        F.lit(0).cast("long"),
        lambda acc, shingle: acc + F.col("weights")[shingle],
    )
    scored = passages.withColumn("similarity", weight / F.col("total_weight"))
    best = F.max(
        F.struct("similarity", (-F.col("first_word")).alias("earliness"), "passage")
    ).alias("best")
    matches = (
        scored.groupBy(*corpus.ROW_KEY, "item_id")
        .agg(best)
        .filter(F.col("best.similarity") >= config.threshold)
    )
    return matches.selectExpr(
        *corpus.ROW_KEY,
        "item_id",
        "best.similarity",
        "-best.earliness AS first_word",
        "best.passage",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Flag each input row as contaminated or clean.

    The output columns are ``doc_id``, ``contaminated``, ``n_items``, and the best match's ``item_id`` and
    ``similarity``. Ties are broken by the smallest item id.

    Texts are searched without truncation, and null or empty texts are clean. Duplicate rows get the same result, and
    rows with a duplicate or null id are each evaluated on their own text. Other columns are ignored. An empty
    benchmark leaves all rows clean, and empty input returns no rows.
    """
    matches_by_doc = find_contamination(docs, benchmark, config).groupBy(
        *corpus.ROW_KEY
    )
    match_summary = matches_by_doc.agg(
        F.count("*").alias("n_items"),
        F.expr("min(struct(-similarity, item_id)).item_id AS item_id"),
        F.max("similarity").alias("similarity"),
    )
    return join_per_key(
        docs.select(*corpus.row_key()), match_summary, corpus.ROW_KEY, "left"
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0L) AS n_items",
        "item_id",
        "coalesce(similarity, 0D) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows that :func:`flag_contaminated` considers clean, preserving all columns."""
    matched_keys = materialize(
        find_contamination(docs, benchmark, config).select(*corpus.ROW_KEY)
    )
    clean = join_per_key(
        corpus.pack_rows(docs),
        corpus.broadcast_if_small(matched_keys),
        corpus.ROW_KEY,
        "left_anti",
    )
    return clean.select("row.*")


def compute_simhashes(rows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per ``position`` in ``words``, with a ``print_<width>`` SimHash column for each width.

    A fingerprint is only valid if its window fits in the remaining words. The majority vote runs on all 64 bits at
    once, using a bit-sliced counter with one column per binary digit. Windows that start at the same position extend
    one another, so they share the counter.
    """
    last_pos = f"size(hashes) - {min(widths)}"
    windows = rows.withColumn(
        "hashes", F.expr("transform(words, word -> xxhash64(word))")
    )
    windows = windows.withColumn(
        "position",
        F.expr(f"explode(if({last_pos} >= 0, sequence(0, {last_pos}), NULL))"),
    )
    counter = _BitCounter()
    fingerprints = {}
    for offset in range(max(widths)):
        counter.add(f"coalesce(get(hashes, position + {offset}), 0L)")
        if offset + 1 in widths:
            fingerprints[f"print_{offset + 1}"] = F.expr(
                counter.at_least(offset // 2 + 1)
            )
    input_layer, *adder_layers = counter.layers()
    # The explode makes codegen start a new method. A single method for inputs and adders would be too large to compile.
    for layer in (input_layer, ["explode(array(0))"], *adder_layers):
        windows = windows.selectExpr("*", *layer)
    return windows.withColumns(fingerprints).select(
        *rows.columns, "position", *fingerprints
    )


class _BitCounter:
    """Builds the columns of a carry-save adder over 64-bit words, in layers that depend only on earlier layers."""

    def __init__(self) -> None:
        self._digits: dict[int, list[str]] = defaultdict(list)
        self._columns: dict[str, tuple[int, str]] = {}

    def add(self, expression: str) -> None:
        self._digits[0].append(self._define(expression))

    def at_least(self, count: int) -> str:
        """Return a SQL expression for the mask of bits set in at least ``count`` of the words added so far."""
        mask, digit = "-1L", 0
        while operands := self._digits[digit]:
            while len(operands) > 1:
                operands.sort(key=lambda name: self._columns[name][0])
                a, b, *c = inputs = operands[:3]
                carry = f"({a} & {b}) | ({c[0]} & ({a} ^ {b}))" if c else f"{a} & {b}"
                operands[:3] = [self._define(" ^ ".join(inputs), inputs)]
                self._digits[digit + 1].append(self._define(carry, inputs))
            mask = f"({operands[0]} {'&' if count >> digit & 1 else '|'} {mask})"
            digit += 1
        return mask

    def layers(self) -> list[list[str]]:
        layers = defaultdict(list)
        for name, (depth, expression) in self._columns.items():
            layers[depth].append(f"{expression} AS {name}")
        return [layers[depth] for depth in sorted(layers)]

    def _define(self, expression: str, inputs: Sequence[str] = ()) -> str:
        name = f"bits_{len(self._columns)}"
        self._columns[name] = (
            max((self._columns[input_col][0] + 1 for input_col in inputs), default=0),
            expression,
        )
        return name


def _candidates(docs: DataFrame, items: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the item-length ``passage`` around each window within the Hamming radius of an ``item`` fingerprint.

    Each index chunk's matches are materialized before the next chunk is broadcast, so only one is held at a time.
    """
    items = items.withColumn("widths", _item_widths(config))
    widths = sorted(
        width for (width,) in items.select(F.explode("widths")).distinct().collect()
    ) or [WIDTHS[0]]
    index = materialize(_build_item_index(items, widths, config.radius))
    num_chunks = max(-(-index.count() // config.index_rows), 1)

    keys_sql = ", ".join(
        key for width in widths for key in _block_keys(width, config.radius)
    )
    probes = compute_simhashes(docs, widths).withColumn(
        "probe", F.expr(f"explode(array({keys_sql}))")
    )
    doc_fingerprint = f"CASE width {' '.join(f'WHEN {width} THEN print_{width}' for width in widths)} END"
    join_condition = F.expr(
        f"probe = key AND bit_count(print ^ {doc_fingerprint}) <= {config.radius}"
    )
    first_word = F.greatest(F.col("position") - F.col("offset"), F.lit(0))
    passage = F.array_join(F.slice("words", first_word + 1, "length"), " ")

    def search_chunk(chunk_id: int) -> DataFrame:
        index_chunk = index.filter(
            F.pmod(F.xxhash64("item", "offset"), F.lit(num_chunks)) == chunk_id
        )
        matches = probes.join(F.broadcast(index_chunk), join_condition).filter(
            "position + width <= size(words)"
        )
        return matches.select(
            *corpus.ROW_KEY,
            "item",
            first_word.alias("first_word"),
            passage.alias("passage"),
        )

    return union_all(
        materialize(search_chunk(chunk_id).distinct()) for chunk_id in range(num_chunks)
    )


def _item_widths(config: SearchConfig) -> Column:
    """Return the window widths at which to index an item, up to the item's length.

    The minimum is the largest width that fits an intact run of words in any copy that reaches the threshold. Edits
    split a copy into runs, and each split loses ``shingle_words`` shingles. This bounds the number of runs, assuming
    the item's shingles have similar weights.
    """
    num_words = F.size("words")
    overlap = config.shingle_words - 1
    num_shingles = F.greatest(num_words - overlap, F.lit(1))
    max_runs = (
        F.floor((1 - config.threshold) * num_shingles / config.shingle_words + 1e-9) + 1
    )
    intact_length = F.least(
        num_words, F.ceil(config.threshold * num_shingles / max_runs - 1e-9) + overlap
    )
    min_width = F.array_max(
        F.filter(F.lit(list(WIDTHS)), lambda width: width <= intact_length)
    )
    return F.filter(
        F.lit(list(WIDTHS)), lambda width: width.between(min_width, num_words)
    )


def _build_item_index(
    items: DataFrame, widths: Sequence[int], radius: int
) -> DataFrame:
    """Build an index with one row per fingerprint block of each item window, at the widths selected for that item."""
    entries = (
        f"struct({width} AS width, print_{width} AS print, array({', '.join(_block_keys(width, radius))}) AS keys)"
        for width in widths
    )
    windows = compute_simhashes(items, widths).selectExpr(
        "item",
        "widths",
        "size(words) AS length",
        "position AS offset",
        f"inline(array({', '.join(entries)}))",
    )
    return windows.filter(
        "array_contains(widths, width) AND offset + width <= length"
    ).selectExpr("item", "length", "offset", "width", "print", "explode(keys) AS key")


def _block_keys(width: int, radius: int) -> list[str]:
    """Return a join key expression per fingerprint block, with the window width and bit offset in the high bits."""
    boundaries = [64 * block // (radius + 1) for block in range(radius + 2)]
    return [
        f"(shiftright(print_{width}, {low}) & {(1 << high - low) - 1}L) | {width * 64 + low << 32}L"
        for low, high in zip(boundaries, boundaries[1:])
    ]


def _weighted_shingles(items: DataFrame, width: int) -> DataFrame:
    """Compute each item's shingle ``weights``: inverse item frequency in integer thousandths, so sums are exact."""
    shingles = items.select(
        "item",
        "item_id",
        F.explode(F.array_distinct(_shingles(width))).alias("shingle"),
    )
    idf = F.ceil(1000 * F.log1p(F.lit(items.count()) / F.count("*"))).alias("weight")
    weighted = join_per_key(shingles, shingles.groupBy("shingle").agg(idf), ["shingle"])
    return weighted.groupBy("item", "item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias(
            "weights"
        ),
        F.sum("weight").alias("total_weight"),
    )


def _words() -> Column:
    return F.array_remove(F.split(F.lower(corpus.text_or_empty()), SEPARATOR), "")


def _shingles(width: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
