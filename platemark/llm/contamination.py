"""Detect benchmark contamination using size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, so fixed-length signatures
would not match. Instead, items are partitioned by size, and each partition sets the length of a
bottom-k MinHash sketch (the item's lowest shingle hashes). A document probes the index with its
hashes up to the maximum sketch hash of any partition it is long enough to match. The fraction of
a sketch that matches estimates containment, and pairs with enough hits are verified against all
shingles.

A sketch is longer than the number of shingles a match may miss, so there are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.llm.rows import (
    nest_rows,
    broadcast_if_small,
    document_key,
    sparse_join,
    stored,
    unnest_rows,
)
from platemark.operators.joins import lookup

_WORD = r"[a-z0-9\p{L}\p{M}\p{N}]+"
# Minimum sketch hits per candidate, so that a single common phrase is not enough to qualify.
_MIN_HITS = 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 5, percent: int = 80
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs with ``containment`` of at least ``percent`` / 100.

    Containment is the fraction of the item's distinct ``ngram_size``-word shingles found in the
    document. Words are case-insensitive runs of letters and digits. An item with fewer words is
    too short to indicate contamination, so it only matches a document of exactly those words.
    An item with no words never matches.
    """
    matches = _find_matches(docs, benchmark, ngram_size, percent)
    return matches.select("key.doc_id", "item.item_id", "containment")


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``containment``.

    Ties are broken by lowest item id. Both best-match columns are null if nothing matches.
    See ``find_contamination``.
    """
    doc_stats = (
        _find_matches(docs, benchmark, ngram_size, percent)
        .groupBy("key")
        .agg(
            F.count("*").alias("items"),
            F.min(
                F.struct((-F.col("containment")).alias("lack"), "item.item_id")
            ).alias("best"),
        )
    )
    return unnest_rows(
        nest_rows(docs, key=document_key()).join(
            broadcast_if_small(stored(doc_stats)), "key", "left"
        ),
        contaminated=F.isnotnull("items"),
        n_items=F.coalesce("items", F.lit(0)),
        item_id=F.col("best.item_id"),
        containment=-F.col("best.lack"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged; see ``find_contamination``."""
    keys = stored(
        _find_matches(docs, benchmark, ngram_size, percent).select("key").distinct()
    )
    return unnest_rows(
        sparse_join(nest_rows(docs, key=document_key()), keys, "key", "left_anti")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, percent: int
) -> DataFrame:
    if ngram_size < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    texts = docs.select(document_key().alias("key"), "text")
    items = stored(_sketch_items(benchmark, ngram_size, percent))
    candidates = stored(_find_candidates(texts, items, ngram_size))

    candidate_docs = sparse_join(texts, candidates.select("key"), "key", "left_semi")
    item_shingles = stored(
        items.select(F.explode("shingles").alias("shingle")).distinct()
    )
    matched_shingles = (
        sparse_join(
            _shingles(candidate_docs, ngram_size), item_shingles, "shingle", "left_semi"
        )
        .groupBy("key")
        .agg(F.collect_set("shingle").alias("held"))
    )
    overlap = F.size(F.array_intersect("shingles", "held"))
    return (
        lookup(candidates, items, ["item"], spread_by="key")
        .join(matched_shingles, "key")
        .filter(overlap >= F.col("needed"))
        .select("key", "item", (overlap / F.size("shingles")).alias("containment"))
    )


def _shingles(texts: DataFrame, ngram_size: int) -> DataFrame:
    """Explode each text into ``shingle`` hashes, with its ``key`` and shingle count (``size``)."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    size = F.when(
        F.size("words") > 0, F.greatest(F.size("words") - (ngram_size - 1), F.lit(1))
    )
    # Out-of-bounds positions return null, which xxhash64 ignores.
    shingle = F.xxhash64(
        *(F.get("words", F.col("at") + offset) for offset in range(ngram_size))
    )
    return (
        texts.select("key", words.alias("words"))
        .withColumn("at", F.explode(F.sequence(F.lit(0), size - 1)))
        .select("key", size.alias("size"), shingle.alias("shingle"))
    )


def _sketch_items(benchmark: DataFrame, ngram_size: int, percent: int) -> DataFrame:
    """Build the sorted ``shingles`` and MinHash sketch (``minima``) for each benchmark ``item``.

    Partition ``p`` holds items with up to ``2**p`` shingles. A match must contain at least
    ``needed`` shingles and ``needed_hits`` sketch hashes.
    """
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    shingle_sets = (
        _shingles(benchmark.select(item_key.alias("key"), "text"), ngram_size)
        .groupBy(F.col("key").alias("item"))
        .agg(F.sort_array(F.collect_set("shingle")).alias("shingles"))
    )
    size = F.size("shingles").cast("bigint")

    def get_max_misses(n_shingles: Column) -> Column:
        return F.floor(n_shingles * (100 - percent) / 100)

    partition = F.ceil(F.log2(size))
    sketch_length = F.least(size, get_max_misses(F.pow(2, partition)) + _MIN_HITS).cast(
        "int"
    )
    return shingle_sets.withColumns(
        {
            "needed": size - get_max_misses(size),
            "partition": partition,
            "minima": F.slice("shingles", 1, sketch_length),
            "needed_hits": sketch_length - get_max_misses(size),
        }
    )


def _find_candidates(texts: DataFrame, items: DataFrame, ngram_size: int) -> DataFrame:
    """Return candidate (``key``, ``item``) pairs with at least ``needed_hits`` sketch hits."""
    bounds = items.groupBy("partition").agg(
        F.min("needed"), F.max(F.array_max("minima"))
    )
    cutoffs = [
        F.when(F.col("size") >= min_size, max_hash)
        for _, min_size, max_hash in bounds.collect()
    ]
    null = F.lit(None).cast("bigint")
    probes = _shingles(texts, ngram_size).filter(
        F.col("shingle") <= F.greatest(null, null, *cutoffs)
    )
    index = stored(
        items.select("item", "needed_hits", F.explode("minima").alias("shingle"))
    )
    return (
        sparse_join(probes, index, "shingle")
        .groupBy("key", "item", "needed_hits")
        .agg(F.count_distinct("shingle").alias("hits"))
        .filter(F.col("hits") >= F.col("needed_hits"))
        .select("key", "item")
    )
