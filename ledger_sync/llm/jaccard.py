"""Exact Jaccard similarity join over word shingle sets, using a forest of signature trees.

A single tree over the whole corpus could not prune anything, because its upper-level bitmaps would be saturated. The
sets are therefore partitioned into trees first, such that every similar pair shares a tree:

1. Order shingles by ascending frequency. Similar sets must share several of their first shingles, their *prefixes*
   (Wang et al., "Can We Beat the Prefix Filtering?", 2012). A document that shares too few is a singleton.
2. Deduplicate the remaining sets. Each shared prefix shingle maps to a tree, identified by the smallest id of a set
   with that shingle in its prefix, and each set is assigned to the trees of its prefix. Near-duplicates map to the
   same few trees regardless of their length.
3. Split large trees into subtrees of bounded size. A task processes a *tile*, one subtree compared with itself or
   with one other subtree, so a whole group of documents never has to fit in memory.

To find connected components, each set is first compared only within its own subtree of its largest tree. After that,
a tree is traversed only for the sets outside its largest component, so a very large cluster of near-duplicates is
shuffled roughly once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledger_sync.llm import corpus
from ledger_sync.llm.shingles import run_starts, shingle_sets
from ledger_sync.llm.signature_tree import find_similar_pairs
from ledger_sync.operators.graphs import connected_components
from ledger_sync.operators.keyed import join_per_key
from ledger_sync.session import materialize

# Number of hash slots for counting repeated shingles. Bounds the size of the table that is collected and broadcast.
_SLOTS = 1 << 22

# Average number of sets per subtree that are replicated to the parent subtree, to connect clusters across subtrees.
_NUM_REPRESENTATIVES = 12

_TILE_KEY = ["tree", "low", "high"]
_CLASS_ID = "nvl2(first, first.doc_id, doc_id) AS class_id"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent``."""

    percent: int = 75
    width: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError("percent must be from 1 to 100, and width positive")

    def prefix_length(self, size: int) -> int:
        return size and size - self._least_overlap(size) + self._witnesses(size)

    def least_shared(self, size: int) -> int:
        """Return the minimum number of shingles that a set's prefix shares with the prefix of any matching set."""
        return self._witnesses(self._least_overlap(size))

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)

    def _witnesses(self, size: int) -> int:
        """Return the prefix extension, scaled by size so a few shared sentences do not make a long text a candidate."""
        return 1 + self._least_overlap(size) // 6


@dataclass(frozen=True)
class SubtreeLimits:
    """Limits on the mean number of sets and shingles per subtree. Larger trees are split; results are unaffected."""

    sets: int = 96
    shingles: int = 400_000


class JaccardJoin:
    """A Jaccard similarity self-join over the full texts of a corpus. Shingles are compared by 64-bit hash.

    Null, empty and blank texts have no shingles and match nothing, not even their own duplicates. Other identical rows
    match like any duplicates, and rows that share an id are each evaluated on their own text. A null id becomes the
    component id only if the component has no other id. Other columns are ignored, and empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        bound: SubtreeLimits = SubtreeLimits(),
    ) -> None:
        self._docs = docs
        self._similarity = similarity
        self._bound = bound
        summarize = partial(_summarize_shingle_sets, similarity)
        schema = "n_shingles long, digest binary, prefix_length long, least_shared long, repeats array<int>"
        self._rows = materialize(
            corpus.map_texts(corpus.texts(docs), summarize, schema)
        )
        frequencies = self._count_repeats()
        self._sets = materialize(self._sets_with_company(frequencies))
        frequencies.destroy()
        self._members = materialize(self._deal_into_trees())

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

        A connected component's id is its smallest document id, and its size is its row count.
        """
        return join_per_key(self._rows, self._groups(), ["digest"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "nvl2(keeper, keeper.doc_id, doc_id) AS component_id",
            "coalesce(component_size, 1L) AS component_size",
        )

    def one_of_each(self) -> DataFrame:
        """Deduplicate the documents, keeping the row with the smallest id per component and preserving all columns."""
        duplicates = join_per_key(
            self._rows, self._groups().filter("component_size > 1"), ["digest"]
        )
        is_kept = F.expr("doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash")
        key_stats = materialize(
            duplicates.groupBy(*corpus.ROW_KEY, is_kept.alias("stays")).count()
        )
        drop_keys = corpus.broadcast_if_small(
            key_stats.filter("count > 1 OR NOT stays")
        )
        dedup_keys = corpus.broadcast_if_small(key_stats.filter("count > 1 AND stays"))
        docs = corpus.pack_rows(self._docs)
        deduped = join_per_key(
            docs, dedup_keys, corpus.ROW_KEY, "left_semi"
        ).dropDuplicates(list(corpus.ROW_KEY))
        return (
            join_per_key(docs, drop_keys, corpus.ROW_KEY, "left_anti")
            .union(deduped)
            .select("row.*")
        )

    def links(self) -> DataFrame:
        """Return every matching pair of distinct sets: each set's smallest document id, the overlap and the similarity.

        The output can be quadratic in the number of near-duplicates. :meth:`classes` shows which documents share a set.
        """
        pairs = self._linked_sets()
        for side in ("node", "other"):
            lookup = self._sets.selectExpr(
                f"set_id AS {side}",
                f"first.doc_id AS {side}_id",
                f"size AS {side}_size",
            )
            pairs = join_per_key(pairs, lookup, [side])
        return pairs.selectExpr(
            "least(node_id, other_id) AS doc_id",
            "if(node_id <=> least(node_id, other_id), other_id, node_id) AS other_id",
            "overlap",
            "overlap / (node_size + other_size - overlap) AS similarity",
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id with an identical shingle set."""
        rows = join_per_key(
            self._rows, self._sets.select("digest", "first"), ["digest"], "left"
        )
        return rows.selectExpr("doc_id", _CLASS_ID)

    def link_counts(self) -> DataFrame:
        """Return the output of :meth:`classes` plus ``n_links``, the number of other rows that each row matches.

        Rows with identical sets are counted without enumerating pairs. Distinct sets are paired as in :meth:`links`.
        """
        edges = self._linked_sets().selectExpr(
            "stack(2, node, other, other, node) AS (set_id, partner)"
        )
        neighbors = join_per_key(
            edges, self._sets.selectExpr("set_id AS partner", "copies"), ["partner"]
        )
        match_counts = neighbors.groupBy("set_id").agg(F.sum("copies").alias("linked"))
        sets = join_per_key(
            self._sets.select("set_id", "digest", "first", "copies"),
            match_counts,
            ["set_id"],
            "left",
        )
        rows = join_per_key(self._rows, sets, ["digest"], "left")
        return rows.selectExpr(
            "doc_id",
            _CLASS_ID,
            "zeroifnull(copies - 1) + zeroifnull(linked) AS n_links",
        )

    def _linked_sets(self) -> DataFrame:
        """Return the distinct pairs of matching sets as ``node``, ``other`` and ``overlap``."""
        return self._traverse(
            self._tiles(self._members.withColumn("stray", F.lit(True))), spanning=False
        ).distinct()

    def _count_repeats(self) -> Broadcast:
        """Broadcast approximate, log-scaled shingle frequencies as one byte per hash slot.

        Any shingle order gives exact results; ordering by frequency keeps the trees small.
        """
        repeats = self._rows.select(F.explode("repeats").alias("slot")).groupBy("slot")
        levels = repeats.agg(
            F.least(F.ceil(4 * F.log1p(F.count("*"))), F.lit(127))
            .cast("byte")
            .alias("level")
        )
        table = levels.toArrow()
        frequencies = np.zeros(_SLOTS, np.int8)
        frequencies[table["slot"].to_numpy()] = table["level"].to_numpy()
        return self._docs.sparkSession.sparkContext.broadcast(frequencies)

    def _sets_with_company(self, commonness: Broadcast) -> DataFrame:
        """Apply the prefix filter, returning one row per distinct set with enough shared prefix shingles to match."""
        texts = corpus.texts(self._docs)
        prefix_fn = partial(_compute_prefixes, self._similarity, commonness)
        prefixes = corpus.map_texts(
            texts.select("doc_id", "text"), prefix_fn, "prefix array<long>"
        )
        doc_freqs = prefixes.select(
            "doc_id", F.explode("prefix").alias("shingle")
        ).groupBy("shingle")
        doc_freqs = doc_freqs.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        )
        unshared_counts = (
            doc_freqs.filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("unshared"))
        )
        # Rows that share an id are pruned together or not at all.
        rows = self._rows.filter("n_shingles > 0")
        max_unshared = rows.groupBy("doc_id").agg(
            (F.sum("prefix_length") - F.min("least_shared")).alias("spare")
        )
        singletons = join_per_key(max_unshared, unshared_counts, ["doc_id"]).filter(
            "unshared > spare"
        )

        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), *corpus.ROW_KEY)
        ).alias("first")
        groups = join_per_key(rows, singletons, ["doc_id"], "left_anti").groupBy(
            "digest", "n_shingles", "least_shared"
        )
        groups = materialize(groups.agg(first_row, F.count("*").alias("copies")))
        canonical = groups.select(
            "*", "first.doc_id", "first.text_hash"
        ).withColumnRenamed("n_shingles", "size")
        candidates = join_per_key(
            texts, corpus.broadcast_if_small(canonical), corpus.ROW_KEY
        ).drop(*corpus.ROW_KEY)
        set_fn = partial(prefix_fn, with_shingles=True)
        sets = corpus.map_texts(
            candidates.dropDuplicates(["digest"]),
            set_fn,
            "prefix array<long>, shingles binary",
        )
        # Sort before assigning ids so that they are deterministic across task retries.
        return sets.sortWithinPartitions("digest").withColumn(
            "set_id", F.monotonically_increasing_id()
        )

    def _deal_into_trees(self) -> DataFrame:
        """Assign sets to trees, returning one row per assignment.

        Matching sets still share a tree if each ignores fewer than half of the shingles they must have in common. Each
        set therefore skips the trees it overlaps least, which are those it would be assigned to only by chance.
        """
        postings = self._sets.select(
            "set_id", "size", "least_shared", F.explode("prefix").alias("shingle")
        )
        tree_ids = postings.groupBy("shingle").agg(
            F.min("set_id").alias("tree"), F.count("*").alias("holders")
        )
        shared_postings = join_per_key(
            postings, tree_ids.filter("holders > 1"), ["shingle"]
        )
        counts = shared_postings.groupBy(
            "set_id", "size", "least_shared", "tree"
        ).count()
        window = Window.partitionBy("set_id")
        running_total = F.sum("count").over(window.orderBy("count", F.desc("tree")))
        needed = (F.sum("count").over(window) >= F.col("least_shared")) & (
            2 * running_total >= F.col("least_shared")
        )
        return (
            counts.withColumn("needed", needed)
            .filter("needed")
            .selectExpr("set_id", "size", "set_id label", "tree")
        )

    def _groups(self) -> DataFrame:
        """Return the component's canonical row (``keeper``) and row count for each candidate ``digest``."""
        sets = join_per_key(
            self._sets.select("set_id", "digest", "first", "copies"),
            self._labels(),
            ["set_id"],
        )
        components = sets.groupBy("label").agg(
            F.min("first").alias("keeper"), F.sum("copies").alias("component_size")
        )
        return join_per_key(sets, components, ["label"]).select(
            "digest", "keeper", "component_size"
        )

    def _labels(self) -> DataFrame:
        """Return the connected component ``label`` of each ``set_id``."""
        num_subtrees = self._subtrees(F.lit(True)).alias("subtrees")
        trees = (
            self._members.groupBy("tree")
            .agg(num_subtrees, F.count("*").alias("n"))
            .filter("n > 1")
        )
        primary = join_per_key(self._members, trees, ["tree"]).groupBy(
            "set_id", "label"
        )
        primary = primary.agg(F.max(F.struct("n", "tree", "subtrees")).alias("largest"))
        primary = materialize(primary.select("set_id", "label", "largest.*"))
        subtree = F.pmod(F.xxhash64("tree", "set_id"), "subtrees")
        sampled = (subtree > 0) & (
            F.pmod(F.xxhash64("set_id", "tree"), "n")
            < _NUM_REPRESENTATIVES * F.col("subtrees")
        )
        targets = F.when(sampled, F.array(subtree, F.shiftright(subtree, 1))).otherwise(
            F.array(subtree)
        )
        tiles = primary.withColumn("low", F.explode(targets)).withColumns(
            {"high": F.col("low"), "side": F.lit(False)}
        )
        labels = self._relabel(
            self._sets.selectExpr("set_id", "set_id AS label"), tiles
        )

        unresolved = materialize(
            self._unsettled(labels.join(primary.drop("label"), "set_id"))
        )
        return (
            labels
            if unresolved.isEmpty()
            else self._relabel(labels, self._tiles(unresolved))
        )

    def _unsettled(self, primary_trees: DataFrame) -> DataFrame:
        """Return the members of trees that may still contain a match between different labels.

        ``stray`` flags members outside the tree's largest component. A tree whose members all have the same primary
        (largest) tree is covered by that tree, which has been fully processed unless it was split.
        """
        primary_trees = primary_trees.selectExpr(
            "set_id", "label", "tree AS largest_tree", "subtrees"
        )
        members = join_per_key(self._members.drop("label"), primary_trees, ["set_id"])
        label_stats = members.groupBy("tree", "label").agg(
            F.sum("size").alias("share"),
            F.min("largest_tree").alias("first"),
            F.max("largest_tree").alias("last"),
            F.expr("any(largest_tree = tree AND subtrees > 1) AS cut"),
        )
        trees = label_stats.groupBy("tree").agg(
            F.expr("max(struct(share, label)).label AS commonest"),
            F.expr("count(*) > 1 AND (min(first) < max(last) OR any(cut)) AS open"),
        )
        return join_per_key(members, trees.filter("open"), ["tree"]).selectExpr(
            "tree", "set_id", "size", "label", "label != commonest AS stray"
        )

    def _relabel(self, labels: DataFrame, tiles: DataFrame) -> DataFrame:
        components = connected_components(
            materialize(self._traverse(tiles, spanning=True))
        )
        labels = join_per_key(
            labels, components.withColumnRenamed("node", "label"), ["label"], "left"
        )
        return materialize(
            labels.select("set_id", F.coalesce("component", "label").alias("label"))
        )

    def _subtrees(self, condition: Column) -> Column:
        """Return the number of subtrees needed for the members of a tree that satisfy ``condition``."""
        num_shingles = F.sum(F.when(condition, F.col("size")))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / self._bound.sets,
                num_shingles / self._bound.shingles,
            )
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Pair each subtree of ``stray`` members with itself, later ``stray`` subtrees and the rest of its tree."""
        is_stray = F.col("stray")
        salt = F.xxhash64("tree", "set_id")
        subtree_counts = members.groupBy("tree").agg(
            self._subtrees(is_stray).alias("strays"),
            self._subtrees(~is_stray).alias("rest"),
        )
        subtree = F.when(is_stray, F.pmod(salt, "strays")).otherwise(
            F.col("strays") + F.pmod(salt, "rest")
        )
        assigned = join_per_key(members, subtree_counts, ["tree"]).withColumn(
            "home", subtree
        )
        replicated = assigned.withColumn(
            "other", F.expr("explode(sequence(0, strays + if(stray, rest, 0) - 1))")
        )
        return replicated.withColumns(
            {
                "low": F.least("home", "other"),
                "high": F.greatest("home", "other"),
                "side": F.expr("home > other"),
            }
        )

    def _traverse(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return the edges between labels in each tile, or only a spanning forest if ``spanning`` is set."""
        tiles = corpus.broadcast_if_small(
            materialize(tiles.select(*_TILE_KEY, "side", "label", "set_id"))
        )
        tile_sets = tiles.join(self._sets, "set_id").select(
            *_TILE_KEY, "side", "label", "shingles"
        )
        traverse = partial(_traverse_tiles, self._similarity.percent, spanning)
        sorted_sets = tile_sets.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
        return sorted_sets.mapInArrow(
            traverse, "node long, other long" + ("" if spanning else ", overlap long")
        )


def _summarize_shingle_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> dict[str, pa.Array]:
    """Compute each shingle set's size, digest and prefix filter bounds.

    The first row's ``repeats`` also lists the hash slots of shingles repeated across the batch's distinct sets.
    """
    sets = list(shingle_sets(texts, similarity.width))
    sizes = [len(hashes) for hashes in sets]
    digests = [xxh3_128_digest(hashes) for hashes in sets]
    shingles = np.sort(np.concatenate(list(dict(zip(digests, sets)).values())))
    repeats = (shingles[~run_starts(shingles)] % _SLOTS).astype(np.int32)
    return {
        "n_shingles": pa.array(sizes),
        "digest": pa.array(digests),
        "prefix_length": pa.array(map(similarity.prefix_length, sizes)),
        "least_shared": pa.array(map(similarity.least_shared, sizes)),
        "repeats": pa.ListArray.from_arrays([0] + [len(repeats)] * len(sets), repeats),
    }


def _compute_prefixes(
    similarity: SimilarityConfig,
    commonness: Broadcast,
    texts: pa.Array,
    with_shingles: bool = False,
) -> dict[str, pa.Array]:
    sets = list(shingle_sets(texts, similarity.width))
    frequencies = commonness.value
    sort_orders = (
        np.argsort(frequencies[hashes & _SLOTS - 1], kind="stable") for hashes in sets
    )
    prefixes = [
        hashes[order[: similarity.prefix_length(len(hashes))]]
        for hashes, order in zip(sets, sort_orders)
    ]
    columns = {"prefix": pa.array(prefixes, pa.list_(pa.int64()))}
    return (
        columns | {"shingles": pa.array([hashes.tobytes() for hashes in sets])}
        if with_shingles
        else columns
    )


def _traverse_tiles(
    percent: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*map(corpus.python_values, batch.columns))
    )
    column_names = ["node", "other"] if spanning else ["node", "other", "overlap"]
    edge_buffer = []
    buffer_size = 0
    for (_, low, high), tile in groupby(rows, key=lambda row: row[: len(_TILE_KEY)]):
        *_, sides, labels, shingles = zip(*tile)
        sets = [np.frombuffer(serialized, np.int64) for serialized in shingles]
        labels = np.array(labels)
        left, right, overlap = find_similar_pairs(
            sets, labels, percent, None if low == high else np.array(sides)
        )
        if spanning:
            edge_buffer.append(_spanning_edges(labels, left, right))
        else:
            edge_buffer.append(
                np.vstack([np.sort([labels[left], labels[right]], axis=0), overlap])
            )
        if (buffer_size := buffer_size + edge_buffer[-1].shape[1] + 1) >= 1 << 16:
            yield pa.record_batch(
                list(np.concatenate(edge_buffer, axis=1)), column_names
            )
            edge_buffer, buffer_size = [], 0
    if edge_buffer:
        yield pa.record_batch(list(np.concatenate(edge_buffer, axis=1)), column_names)


def _spanning_edges(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Use union-find to return one edge from each non-root label to the smallest label in its component.

    ``left`` and ``right`` hold the endpoints of the input edges as indices into ``labels``.
    """
    unique_labels, nodes = np.unique(labels, return_inverse=True)
    roots = np.arange(len(unique_labels))
    left = nodes[left]
    right = nodes[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return np.stack([unique_labels, unique_labels[roots]])[
        :, unique_labels != unique_labels[roots]
    ]
