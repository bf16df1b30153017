"""Exact Jaccard self-join on word shingles, using prefix filtering under three global orderings.

Under any global token ordering, two sets that meet the similarity threshold share a token in their
prefixes. An inverted index over rarest-first prefixes generates candidate pairs. A candidate must
also pass the prefix filters in ascending and descending hash order before its intersection is
computed (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

Text is split into words on ASCII whitespace, and A to Z are lowercased. A text with fewer words
than the shingle width has one shingle; a text with no words has none and matches nothing. Shingles
are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from platemark.llm.batches import make_text_udf
from platemark.llm.rows import (
    nest_rows,
    prevent_inlining,
    document_key,
    sparse_join,
    stored,
    stored_briefly,
    unnest_rows,
)
from platemark.llm.words import shingle_set
from platemark.operators.components import find_component_roots
from platemark.operators.joins import lookup

# Length of the hash range in which the prefilter counts tokens, as a multiple of the prefix length.
_SCREENED_PREFIXES = 1.4
# Tokens with at most this many distinct groups are compared pairwise without another hub round.
_FEW_GROUPS = 64
_TILE_ROWS = 512


class JaccardJoin:
    """Matches documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Identical sets are deduplicated first, so exact duplicates are never compared. ``members`` holds
    the ``key`` and ``digest`` of each row. ``sets`` holds one row per ``digest``, with its
    ``set_no``, its ``size`` and the key of its ``first`` document.
    """

    def __init__(self, docs: DataFrame, width: int = 5, percent: int = 80):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")
        self._width, self._percent = width, percent
        texts = docs.select(document_key().alias("key"), "text")
        hash_fraction = _SCREENED_PREFIXES * (100 - percent) / 100
        shingled = texts.select("key", self._shingles(hash_fraction).alias("set"))
        numbered = shingled.select(
            "key", "set.*", F.monotonically_increasing_id().alias("set_no")
        )
        with stored_briefly(numbered) as rows:
            self.members = stored(rows.select("key", "digest"))
            self.sets = stored(
                rows.groupBy("digest", "size").agg(
                    F.min("set_no").alias("set_no"), F.min("key").alias("first")
                )
            )
            candidate_sets = self._screen(rows)
        self._linkable = self._whole_sets(texts, candidate_sets)
        self._index = self._rarest_first_index()

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``doc_id``, ``other_id`` and ``jaccard``.

        Each set is identified by its first document, and ``other_id`` is the later of the two. The
        output is quadratic in the size of a near-duplicate group; ``groups`` does not depend on it.
        """
        singletons = self._index.withColumn("group", F.col("set_no"))
        edges = self._verify(_cross_group_pairs(_find_unresolved_postings(singletons)))
        return edges.select(
            F.least("node", "other_node")["first"]["doc_id"].alias("doc_id"),
            F.greatest("node", "other_node")["first"]["doc_id"].alias("other_id"),
            "jaccard",
        )

    def groups(self) -> DataFrame:
        """Assign each document to its connected component.

        Returns the document's ``key`` and row count (``rows``), its set's ``size`` and ``first``,
        and ``root``, the key of the first document in the component.
        """
        roots = self._roots().select("node.set_no", F.col("root.first").alias("root"))
        labelled = self.sets.join(roots, "set_no", "left").select(
            "digest", "size", "first", F.coalesce("root", "first").alias("root")
        )
        documents = self.members.groupBy("key", "digest").agg(
            F.count("*").alias("rows")
        )
        grouped = lookup(
            documents, labelled, ["digest"], spread_by="key", probe=self.members
        )
        return stored(grouped.drop("digest"))

    def _shingles(self, hash_fraction: float) -> Column:
        """Build a struct column with the ``digest``, ``size`` and ``tokens`` of each shingle set.

        ``tokens`` only includes hashes in the lowest ``hash_fraction`` of the hash range.
        """
        width = self._width
        max_hash = np.uint64(min(int(hash_fraction * 2**64), 2**64 - 1))

        def shingle_batch(texts: list[bytes]) -> list[tuple]:
            sets = (shingle_set(text, width) for text in texts)
            return [
                (
                    xxh3_128_digest(tokens),
                    len(tokens),
                    tokens[tokens <= max_hash].view(np.int64),
                )
                for tokens in sets
            ]

        return make_text_udf(
            shingle_batch, "digest binary, size bigint, tokens array<bigint>"
        )("text")

    def _screen(self, rows: DataFrame) -> DataFrame:
        """Filter out sets known to have too many unshared tokens to meet the threshold.

        Their rarest-first prefixes cannot overlap any other, so most of a corpus is never indexed.
        """
        duplicates = stored(
            rows.select("set_no").join(self.sets, "set_no", "left_anti")
        )
        unshared_counts = (
            sparse_join(rows, duplicates, "set_no", "left_anti")
            .select("set_no", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(F.min("set_no").alias("set_no"), F.count("*").alias("holders"))
            .filter(F.col("holders") == 1)
            .groupBy("set_no")
            .count()
        )
        max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
        can_match = (max_overlap > 0) & (
            100 * max_overlap >= self._percent * F.col("size")
        )
        return stored(
            self.sets.join(unshared_counts, "set_no", "left").filter(can_match)
        )

    def _whole_sets(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return each set's full ``tokens`` in hash order, with a ``node`` that sorts by document."""
        first_keys = sets.select(F.col("first").alias("key"), "set_no")
        first_docs = sparse_join(texts, first_keys, "key").dropDuplicates(["key"])
        node = F.struct(F.col("key").alias("first"), "set_no").alias("node")
        full_sets = first_docs.select("set_no", node, self._shingles(1).alias("set"))
        return stored(full_sets.select("set_no", "node", "set.size", "set.tokens"))

    def _rarest_first_index(self) -> DataFrame:
        """Build an inverted index of the shared tokens in each set's rarest-first prefix.

        ``reach`` is the size of the largest set that could match without sharing an earlier token.
        """
        tokens = self._linkable.select(
            "set_no", "size", F.explode("tokens").alias("token")
        )
        shared_tokens = tokens.groupBy("token").count().filter(F.col("count") > 1)
        frequency_window = Window.partitionBy("set_no").orderBy(
            F.desc("count"), F.desc("token")
        )
        max_match_size = F.expr(
            f"{100 + self._percent} * remaining div {self._percent} - size"
        )
        return stored(
            lookup(tokens, shared_tokens, ["token"], spread_by="set_no")
            .withColumn(
                "remaining", F.row_number().over(frequency_window).cast("bigint")
            )
            .filter(100 * F.col("remaining") >= self._percent * F.col("size"))
            .select("token", "set_no", "size", max_match_size.alias("reach"))
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate (``set_no``, ``other_no``) pairs and return the matching edges.

        A pair must pass both hash-order prefix filters and then the exact Jaccard threshold.
        """
        pairs = stored(pairs)
        right_sets = self._linkable.toDF(
            "other_no", "other_node", "other_size", "other_tokens"
        )
        left_sets, right_sets = (
            sparse_join(sets, pairs.select(join_key), join_key, "left_semi")
            for sets, join_key in ((self._linkable, "set_no"), (right_sets, "other_no"))
        )
        joined = lookup(pairs, left_sets, ["set_no"], spread_by="other_no")
        joined = lookup(
            joined, right_sets, ["other_no"], spread_by="set_no", probe=pairs
        )

        def slice_prefixes(side: str) -> tuple[Column, Column]:
            length = F.expr(f"int({side}size * {100 - self._percent} div 100 + 1)")
            return F.slice(f"{side}tokens", 1, length), F.slice(
                f"{side}tokens", -length, length
            )

        asc_match, desc_match = map(
            F.arrays_overlap, slice_prefixes(""), slice_prefixes("other_")
        )
        overlap = F.when(
            asc_match & desc_match, F.size(F.array_intersect("tokens", "other_tokens"))
        )
        union_size = F.col("size") + F.col("other_size") - F.col("common")
        return (
            joined.withColumn("common", prevent_inlining(overlap.cast("bigint")))
            .filter(100 * F.col("common") >= self._percent * union_size)
            .select(
                "node", "other_node", (F.col("common") / union_size).alias("jaccard")
            )
        )

    def _roots(self) -> DataFrame:
        """Find the connected components using far fewer comparisons than there are edges.

        Each set is first compared with a single hub, which connects a group of near-duplicates in
        linear time. Only candidates that remain in different groups are then compared pairwise.
        """
        roots = self._linkable.select("node", F.col("node").alias("root")).limit(0)
        postings = pending = self._index.withColumn("group", F.col("set_no"))
        pending_count = math.inf
        while True:
            roots = self._merge(roots, _hub_pairs(pending))
            groups = roots.select("node.set_no", F.col("root.set_no").alias("group"))
            labelled = postings.drop("group").join(groups, "set_no", "left")
            postings = _find_unresolved_postings(
                labelled.withColumn("group", F.coalesce("group", "set_no"))
            )
            pending = postings.filter(
                F.col("is_outsider") & (F.col("groups") > _FEW_GROUPS)
            )
            previous_count = pending_count
            pending_count = pending.count()
            if not 0 < pending_count < 0.9 * previous_count:
                return self._merge(roots, _cross_group_pairs(postings))

    def _merge(self, roots: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = stored(self._verify(pairs).drop("jaccard"))
        return roots if edges.isEmpty() else find_component_roots(edges.union(roots))


def with_similarity_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``class_id``; see ``JaccardJoin``.

    ``component_id`` is the lowest id in the document's connected component, and ``class_id`` is the
    lowest id with an identical shingle set. A document with no words gets its own id for both. A
    null id is only chosen when there is no non-null one.
    """
    groups = JaccardJoin(docs, width, percent).groups()

    def get_group_id(key_col: str) -> Column:
        return F.when(F.col("size") > 0, F.col(key_col)).otherwise(F.col("key"))[
            "doc_id"
        ]

    return unnest_rows(
        nest_rows(docs, key=document_key()).join(groups, "key"),
        n_shingles=F.col("size"),
        component_id=get_group_id("root"),
        class_id=get_group_id("first"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group; see ``JaccardJoin``.

    Rows with no words match nothing and are all kept. If a document has multiple rows, the one that
    sorts first when cast to a string is kept.
    """
    groups = JaccardJoin(docs, width, percent).groups().filter(F.col("size") > 0)
    is_root = F.col("key") == F.col("root")
    has_multiple_rows = F.col("rows") > 1
    rows = nest_rows(docs, key=document_key())
    duplicate_keys = groups.filter(~is_root | has_multiple_rows).select("key")
    deduplicated = sparse_join(rows, duplicate_keys, "key", "left_anti")
    repeated_roots = groups.filter(is_root & has_multiple_rows).select("key")
    if not repeated_roots.isEmpty():
        root_rows = sparse_join(rows, repeated_roots, "key", "left_semi")
        min_row = F.min_by("row", F.col("row").cast("string"))
        deduplicated = deduplicated.unionByName(
            root_rows.groupBy("key").agg(min_row.alias("row"))
        )
    return unnest_rows(deduplicated)


def _passes_length_filter() -> Column:
    return (F.col("size") <= F.col("other.reach")) & (
        F.col("other.size") <= F.col("reach")
    )


def _hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with the most central hub among its tokens.

    A token's hub is the set with the fewest rarer tokens, typically the original from which many
    near-duplicates were derived.
    """
    centrality = (F.col("reach") / F.col("size")).alias("centrality")
    hubs = (
        postings.groupBy("token")
        .agg(
            F.max(F.struct(centrality, "set_no", "size", "reach", "group")).alias(
                "other"
            ),
            F.count("*").alias("holders"),
        )
        .filter(F.col("holders") > 1)
    )
    return (
        lookup(postings, hubs, ["token"], spread_by="set_no")
        .filter((F.col("group") != F.col("other.group")) & _passes_length_filter())
        .groupBy("set_no")
        .agg(F.max("other")["set_no"].alias("other_no"))
    )


def _find_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that may match a posting of the same token in another ``group``.

    Adds the token's group count (``groups``), its posting count (``holders``), and ``is_outsider``,
    which is true for postings outside the token's largest group.
    """
    postings = stored(postings.select("token", "set_no", "size", "reach", "group"))
    group_stats = postings.groupBy("token", "group").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = group_stats.groupBy("token").agg(
        F.count("*").alias("groups"),
        F.sum("holders").alias("holders"),
        F.max(F.struct("holders", "group"))["group"].alias("largest"),
        F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "other"
        ),
    )
    multi_group_tokens = stored(token_stats.filter(F.col("groups") > 1))
    return stored(
        lookup(postings, multi_group_tokens, ["token"], spread_by="set_no")
        .filter(_passes_length_filter())
        .withColumn("is_outsider", F.col("group") != F.col("largest"))
        .drop("largest", "other")
    )


def _cross_group_pairs(unresolved_postings: DataFrame) -> DataFrame:
    """Generate all candidate pairs whose sets belong to different groups.

    The join is salted: each token's postings are hashed into tiles, and postings outside the
    largest group are replicated to every tile.
    """
    num_tiles = F.ceil(F.col("holders") / _TILE_ROWS)
    salted = unresolved_postings.select(
        "token",
        F.pmod(F.xxhash64("set_no"), num_tiles).alias("tile"),
        F.struct("set_no", "size", "reach", "group", "is_outsider").alias("other"),
    )
    replicated = unresolved_postings.filter("is_outsider").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    is_canonical_pair = ~F.col("other.is_outsider") | (
        F.col("group") < F.col("other.group")
    )
    id_cols = "set_no", "other.set_no"
    return (
        replicated.join(salted, ["token", "tile"])
        .filter(is_canonical_pair & _passes_length_filter())
        .select(
            F.least(*id_cols).alias("set_no"), F.greatest(*id_cols).alias("other_no")
        )
        .distinct()
    )
