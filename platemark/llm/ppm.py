"""Text scoring with prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

A byte is predicted from the longest context in which it was observed. Backing off from each longer
context incurs an escape, weighted by the number of distinct bytes seen in that context (method C).
Those bytes are then excluded from the shorter contexts. A shorter context counts a byte once for
each longer context that contains it (update exclusion).

The context trie is stored as a table of n-grams encoded as integers: the lowest byte is the
predicted byte, and the higher bytes are the path from the root to its context. Only the top of the
trie, at most 256 * 257 counts, is shared between tasks. The rest is partitioned by two-byte context
into branches that are processed independently. Each branch has at most ``256 ** (order - 1)``
n-grams, regardless of corpus size.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemark.llm.rows import unnest_rows
from platemark.llm.units import UnitScorer, count_units, sum_unit_scores
from platemark.llm.words import word_hashes, words

# Words never contain a newline, so it is safe to use as the start-of-text and end-of-text marker.
_EDGE = b"\n"
_END_OF_TEXT = np.zeros(1, np.uint64)
_BRANCH_ORDER = 2

Level = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """The ``count`` per ``unit`` for the highest-order n-grams (``grams``) and for ``tokens``."""

    order: int
    grams: DataFrame
    tokens: DataFrame


def train_language_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Count tokens and byte n-grams, using contexts of ``order`` bytes (2 to 6).

    Each text is modelled as its ``words`` joined by single spaces, followed by an end-of-text
    marker. The tokens are the words plus that marker. Duplicate rows are counted every time.
    """
    if not _BRANCH_ORDER <= order <= 6:
        raise ValueError("order must be between 2 and 6")
    ngram_counts = count_units(docs, partial(_extract_ngrams, order=order))
    return LanguageModel(order, ngram_counts, count_units(docs, _hash_tokens))


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_units: int = 2**19
) -> DataFrame:
    """Replace ``text`` with its log10 probability (``score``) and a unigram baseline.

    ``n_bytes`` is the number of bytes scored, and ``bits_per_byte`` is their mean code length.
    ``base_score`` sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the ``n_tokens`` tokens, of
    which ``n_known`` have a training count ``c`` above 0. ``N`` is ``train_tokens`` and ``V`` is
    the vocabulary size. An empty text consists of just the end-of-text marker. An empty model
    yields 8 bits per byte.

    ``broadcast_units`` limits how many unit scores are broadcast; the rest are joined.
    """
    total, vocab_size = model.tokens.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    oov_log_prob = math.log10(0.5 / (total + 0.5 * (vocab_size + 1)))
    log_ratios = model.tokens.select(
        "unit", F.log10(2 * F.col("count") + 1).alias("price")
    )
    score_sums = sum_unit_scores(
        docs,
        broadcast_units,
        tokens=UnitScorer(
            _hash_tokens, model.tokens, lambda units: log_ratios.join(units, "unit")
        ),
        grams=UnitScorer(
            partial(_extract_ngrams, order=model.order),
            model.grams,
            partial(
                _score_ngrams, model=model, top=_build_low_order_levels(model.grams)
            ),
        ),
    )
    return unnest_rows(
        score_sums,
        n_tokens=F.col("tokens.units"),
        n_known=F.col("tokens.priced"),
        train_tokens=F.lit(total).cast("bigint"),
        base_score=F.col("tokens.total") + F.col("tokens.units") * oov_log_prob,
        score=F.col("grams.total"),
        n_bytes=F.col("grams.units"),
        bits_per_byte=F.col("grams.total") * -math.log2(10) / F.col("grams.units"),
    )


def _mask(order: int) -> int:
    return 256 ** (order + 1) - 1


def _hash_tokens(text: bytes) -> np.ndarray:
    return np.concatenate([word_hashes(text), _END_OF_TEXT]).view(np.int64)


def _extract_ngrams(text: bytes, order: int) -> np.ndarray:
    stream = _EDGE * 7 + b" ".join(words(text)) + _EDGE
    sliding_windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=1)
    return sliding_windows.astype(np.int64) & _mask(order)


def _build_low_order_levels(ngrams: DataFrame) -> list[Level]:
    """Return the sorted n-grams and their counts for context orders 0 and 1."""
    trigrams = ngrams.select(
        F.col("unit").bitwiseAND(_mask(2)).alias("unit")
    ).distinct()
    bigram_rows = trigrams.groupBy(F.col("unit").bitwiseAND(_mask(1))).count().collect()
    bigrams, counts = np.array(sorted(bigram_rows), np.int64).reshape(-1, 2).T
    return [np.unique(bigrams & _mask(0), return_counts=True), (bigrams, counts)]


def _score_ngrams(
    asked: DataFrame, model: LanguageModel, top: list[Level]
) -> DataFrame:
    """Score each ``unit`` in ``asked``.

    ``price`` is the log10 probability of the n-gram's last byte given its context.
    """
    order = model.order

    def score_branch(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("unit")
        units = rows["unit"].to_numpy()
        counts = rows["count"].to_numpy()
        levels = [(units[counts > 0], counts[counts > 0])]
        for lower_order in range(order - 1, _BRANCH_ORDER - 1, -1):
            levels.insert(
                0, np.unique(levels[0][0] & _mask(lower_order), return_counts=True)
            )
        root, (bigrams, bigram_counts) = top
        in_parent = bigrams >> 8 == (units[0] & _mask(1)) >> 8
        queries = units[counts == 0]
        log_probs = _backoff_log_probs(
            [root, (bigrams[in_parent], bigram_counts[in_parent]), *levels], queries
        )
        return pa.table({"unit": queries, "price": log_probs})

    rows = model.grams.unionByName(asked.select("unit", F.lit(0).alias("count")))
    branch = F.shiftright(F.col("unit").bitwiseAND(_mask(_BRANCH_ORDER)), 8).alias(
        "branch"
    )
    return rows.groupBy(branch).applyInArrow(score_branch, "unit bigint, price double")


def _backoff_log_probs(levels: list[Level], asked: np.ndarray) -> np.ndarray:
    """Compute log10 probabilities by backing off from the longest context to the empty one.

    Escape probabilities accumulate until each byte is found.
    """
    log_probs = np.zeros(len(asked))
    is_unresolved = np.ones(len(asked), bool)
    excluded_distinct = excluded_count = 0
    for order, (ngrams, counts) in reversed(list(enumerate(levels))):
        suffixes = asked & _mask(order)
        start, end = np.searchsorted(ngrams, [suffixes & ~255, (suffixes | 255) + 1])
        prefix_sums = np.append(0, counts.cumsum())
        freq = np.diff(
            prefix_sums[np.searchsorted(ngrams, [suffixes, suffixes + 1])], axis=0
        )[0]
        distinct = end - start - excluded_distinct
        total = prefix_sums[end] - prefix_sums[start] - excluded_count
        active = is_unresolved & (distinct > 0)
        log_probs[active] += np.log10(
            np.where(freq > 0, freq, distinct)[active] / (total + distinct)[active]
        )
        is_unresolved &= freq == 0

        excluded_distinct = end - start
        if order:
            lower_ngrams, lower_counts = levels[order - 1]
            suffix_counts = lower_counts[
                np.searchsorted(lower_ngrams, ngrams & _mask(order - 1))
            ]
            prefix_sums = np.append(0, suffix_counts.cumsum())
            excluded_count = prefix_sums[end] - prefix_sums[start]
    return log_probs - np.where(is_unresolved, np.log10(256 - excluded_distinct), 0)
