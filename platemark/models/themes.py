"""Find themes in violation texts by spectral clustering of the bipartite document-word graph.

Two texts about the same problem often share no words but are connected through other texts. The
leading singular vectors of the degree-normalized graph capture these connections (Dhillon,
"Co-clustering Documents and Words Using Bipartite Spectral Graph Partitioning", 2001), and k-means
then separates the themes. A document, keyed by ``wording``, is a set of words, so texts that differ
only in their numbers map to the same point.

The graph is stored as an edge table, and matrix multiplication is implemented as a join. The full
vocabulary is therefore used, and only matrices with a few rows per theme are held on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platemark.functions.inspections import cites_violation
from platemark.functions.text import words
from platemark.models.clustering import assign_ranked_clusters
from platemark.operators.joins import lookup
from platemark.workspace import materialize

TEXT_COLUMN = "violation_description"

_LABEL_WORDS = 5
# Fraction of the typical degree added to each word's degree, so rare words do not form themes.
_DEGREE_PRIOR = 0.1
# The subspace dimension is doubled while the smallest eigenvalue exceeds half the largest.
_INITIAL_SUBSPACE_DIM = 32
_NUM_ITERATIONS = 8
# A document whose embedding norm is below this fraction of the maximum is not linked to any theme.
_UNLINKED_THRESHOLD = 1e-3


def cluster_violation_themes(
    facts: DataFrame, themes: int | None = None, seed: int = 0
) -> DataFrame:
    """Return each distinct violation text with its ``citations``, ``theme`` and ``theme_label``.

    The number of ``themes`` is inferred from the data unless given. Themes are numbered from 1 by
    citation count and labelled with their most distinctive words. Rare texts not connected to any
    theme form one extra theme. Theme 0 holds texts with no words, or only stop words.
    """
    stop_words = F.lit(StopWordsRemover.loadDefaultStopWords("english"))
    texts = materialize(
        facts.filter(cites_violation())
        .groupBy(TEXT_COLUMN)
        .agg(F.count("*").alias("citations"))
        .withColumn(
            "words", F.sort_array(F.array_except(words(F.col(TEXT_COLUMN)), stop_words))
        )
        .withColumn("wording", F.md5(F.array_join("words", " ")))
    )
    edges = _build_edges(texts)
    if edges.isEmpty():
        default_theme = {"theme": F.lit(0), "theme_label": F.lit("")}
        return texts.select(TEXT_COLUMN, "citations").withColumns(default_theme)

    assignments = materialize(_assign_themes(edges, themes, seed))
    labels = materialize(_label_themes(edges.join(assignments, "wording")))
    joined = lookup(texts, assignments, ["wording"], spread_by=TEXT_COLUMN, how="left")
    joined = lookup(joined, labels, ["theme"], spread_by=TEXT_COLUMN, how="left")
    return (
        joined.select(TEXT_COLUMN, "citations", "theme", "theme_label")
        .fillna(0)
        .fillna("")
    )


def _build_edges(texts: DataFrame) -> DataFrame:
    """Build one edge per ``wording`` and ``word``, with ``citations`` and a ``strength`` weight.

    A document's weight is the square root of its citation count, split evenly among its words.
    """
    weights = materialize(
        texts.groupBy("wording", "words")
        .agg(F.sum("citations").alias("citations"))
        .withColumn("share", F.try_divide(F.sqrt("citations"), F.size("words")))
        .select("wording", "citations", "share", F.explode("words").alias("word"))
    )
    degree = F.col("degree")
    degrees = materialize(weights.groupBy("word").agg(F.sum("share").alias("degree")))
    (typical_degree,) = degrees.agg(F.sum(degree**2) / F.sum(degree)).first()
    scale = F.sqrt(
        F.sqrt("citations") * (degree + _DEGREE_PRIOR * (typical_degree or 0))
    )
    edges = lookup(weights, degrees, ["word"], spread_by="wording")
    edge_weight = (F.col("share") / scale).alias("strength")
    return materialize(edges.select("wording", "word", "citations", edge_weight))


def _assign_themes(edges: DataFrame, themes: int | None, seed: int) -> DataFrame:
    """Assign a ``theme`` to each ``wording`` by clustering the spectral embeddings."""
    dim = max(_INITIAL_SUBSPACE_DIM, 2 * (themes or 0))
    vectors, eigenvalues, eigenvectors = _leading_subspace(edges, dim, seed)
    while not themes and eigenvalues[-1] > eigenvalues[0] / 2:
        dim *= 2
        vectors, eigenvalues, eigenvectors = _leading_subspace(edges, dim, seed)
    themes = themes or _find_eigengap(eigenvalues)

    norm = F.sqrt(F.aggregate("point", F.lit(0.0), lambda acc, x: acc + x * x))
    embeddings = materialize(
        vectors.select(
            "wording", _multiply_by_matrix(eigenvectors[:, :themes]).alias("point")
        )
        .join(edges.select("wording", "citations").distinct(), "wording")
        .withColumn("length", norm)
    )
    is_linked = (
        F.col("length")
        > _UNLINKED_THRESHOLD * embeddings.agg(F.max("length")).first()[0]
    )
    unit_vector = array_to_vector(F.transform("point", lambda x: x / F.col("length")))
    linked = embeddings.filter(is_linked).withColumn("features", unit_vector)
    if themes == 1:
        clustered = linked.withColumn("cluster", F.lit(1))
    else:
        estimator = KMeans(k=themes, seed=seed, weightCol="citations", initSteps=5)
        clustered = assign_ranked_clusters(linked, estimator, -F.sum("citations"))
    unlinked = embeddings.filter(~is_linked).select("wording", F.lit(themes + 1))
    return clustered.select("wording", F.col("cluster").alias("theme")).union(unlinked)


def _leading_subspace(
    edges: DataFrame, dim: int, seed: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the document vectors, eigenvalues and eigenvectors found by subspace iteration."""
    random_vector = F.expr(
        f"transform(sequence(1, {dim}), n -> double(hash(word, n, {seed})))"
    )
    word_vectors = materialize(
        edges.select("word").distinct().withColumn("vector", random_vector)
    )
    for _ in range(_NUM_ITERATIONS):
        doc_vectors = _spread(edges, word_vectors, "word", "wording", dim)
        word_vectors = _spread(edges, doc_vectors, "wording", "word", dim)

    # The vectors are now nearly collinear. Orthonormalize them, dropping negligible components.
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(
        _gram_matrix(word_vectors, dim)
    )
    is_nonzero = gram_eigenvalues > 1e-13 * gram_eigenvalues.max()
    whitening = (
        gram_eigenvectors
        * is_nonzero
        / np.sqrt(np.where(is_nonzero, gram_eigenvalues, 1))
    )
    word_vectors = materialize(
        word_vectors.select("word", _multiply_by_matrix(whitening).alias("vector"))
    )
    doc_vectors = _spread(edges, word_vectors, "word", "wording", dim)
    eigenvalues, eigenvectors = np.linalg.eigh(_gram_matrix(doc_vectors, dim))
    return doc_vectors, eigenvalues[::-1], eigenvectors[:, ::-1]


def _spread(
    edges: DataFrame, vectors: DataFrame, source_col: str, target_col: str, dim: int
) -> DataFrame:
    """Return the weighted sum of the neighbouring vectors for each node in ``target_col``."""
    sums = ", ".join(f"sum(strength * vector[{i}])" for i in range(dim))
    joined = lookup(edges, vectors, [source_col], spread_by=target_col)
    return materialize(
        joined.groupBy(target_col).agg(F.expr(f"array({sums})").alias("vector"))
    )


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    """Multiply each row's ``vector`` by a matrix."""

    def multiply(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy().reshape(-1, len(matrix))
        return pa.array(list(rows @ matrix), pa.list_(pa.float64()))

    return F.arrow_udf(multiply, "array<double>")("vector")


def _gram_matrix(vectors: DataFrame, dim: int) -> np.ndarray:
    """Sum the outer product of each ``vector`` with itself."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            rows = batch["vector"].flatten().to_numpy().reshape(-1, dim)
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    sums = sorted(partial_sums.groupBy("cell").sum("value").collect())
    return np.array([value for _, value in sums]).reshape(dim, dim)


def _find_eigengap(eigenvalues: np.ndarray) -> int:
    """Return the number of eigenvalues before the first gap that is close to the largest gap.

    The first eigenvalue represents the whole graph, so the gap after it counts only if very large.
    """
    if eigenvalues[1] < eigenvalues[0] / 4:
        return 1
    gaps = -np.diff(eigenvalues[1:])
    return int(np.argmax(gaps >= 0.75 * gaps.max())) + 2


def _label_themes(themed_edges: DataFrame) -> DataFrame:
    """Label each ``theme`` with the words that are frequent in it and rare in other themes."""
    word_counts = themed_edges.groupBy("theme", "word").agg(
        F.sum("citations").alias("uses")
    )
    relevance = F.col("uses") ** 2 / F.sum("uses").over(Window.partitionBy("word"))
    rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("merit"), "word")
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return (
        word_counts.withColumn("merit", relevance)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= _LABEL_WORDS)
        .groupBy("theme")
        .agg(F.array_join(ranked_words, ", ").alias("theme_label"))
    )
