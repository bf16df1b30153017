"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Training uses labels to learn insult stems missing from the built-in lexicon (in any language),
which built-in words are harmless in this corpus, and how match weight and text length map to a
toxicity score.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemark.llm.abuse_grammar import (
    CLASS_WORDS,
    HARM,
    INSULT,
    OTHER,
    PAUSE,
    TRANSDUCERS,
    compose,
)
from platemark.llm.batches import make_text_udf
from platemark.llm.rows import nest_rows, stored, unnest_rows

# Common insults by weight. Lower-weighted words also have harmless meanings.
_KNOWN_INSULTS = {
    1.0: """asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron scum scumbag
        arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    0.7: """disgusting dumb fool jerk pathetic stupid ugly vile worthless
        dumm
        stupide
        tonto""",
}
_INSULT_WEIGHTS = {
    form: weight
    for weight, words in _KNOWN_INSULTS.items()
    for word in words.split()
    for form in (word, word + "s")
}
_WORD_TO_CLASS = {
    word: word_class
    for word_class, words in CLASS_WORDS.items()
    for word in words.split()
}

_SENTENCE_ENDS = bytes.maketrans(b"!?;\n", b"....")
_WORD = re.compile(r"\w+")
_WORD_OR_PUNCTUATION = re.compile(r'\w+|[,:()"“”„«»]')
_MAX_CLAUSE_WEIGHT = 6.0

# A stem is a prefix of a word padded with a trailing space, so "scum " matches only that word.
_STEM_LENGTHS = range(3, 9)
_MAX_HITS_PER_DOCUMENT = 4
_MIN_RATE_RATIO = 8
_FULL_WEIGHT_RATIO = 64
_MIN_NEW_HITS = 2

# Prior log-odds coefficients: intercept, log(1 + evidence) and log(1 + characters). An isolated
# insult is not flagged, but a targeted insult or a threat in a short text is.
_PRIOR = (-3.5, 5.0, -0.3)
_PRIOR_STRENGTH = np.array([0.02, 0.1, 0.5])


@dataclass(frozen=True)
class ToxicityModel:
    """Learned weights for ``stems``, ``harmless`` built-in words, and scoring ``coefficients``."""

    stems: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, float, float] = _PRIOR

    def weigh(self, texts: list[bytes]) -> list[tuple[float, int, str | None]]:
        """Return each text's total match weight, matched clause count and top-weighted clause."""
        decoded = pa.array(
            [t.translate(_SENTENCE_ENDS).decode(errors="replace") for t in texts]
        )
        sentences = pc.split_pattern(pc.utf8_lower(decoded), ".")
        may_match = pc.match_substring_regex(sentences.flatten(), self._triggers)
        text_indices = pc.list_parent_indices(sentences).filter(may_match).to_pylist()
        matches_by_text = [[] for _ in texts]
        for text_idx, sentence in zip(
            text_indices, sentences.flatten().filter(may_match).to_pylist()
        ):
            matches_by_text[text_idx] += self._clauses(sentence)
        return [
            (
                sum(weight for weight, _ in matches),
                len(matches),
                max(matches)[1] if matches else None,
            )
            for matches in matches_by_text
        ]

    @cached_property
    def _triggers(self) -> str:
        """Prefilter regex: a sentence that does not match it cannot match the grammar."""
        return "|".join(
            [*_INSULT_WEIGHTS, *CLASS_WORDS[HARM].split(), *map(str.strip, self.stems)]
        )

    @cached_property
    def _machine(self) -> list[dict[str, tuple[int, float]]]:
        return compose(*TRANSDUCERS)

    def _classify(self, word: str) -> tuple[str, float]:
        if word in _WORD_TO_CLASS:
            return _WORD_TO_CLASS[word], 1.0
        builtin_weight = 0 if word in self.harmless else _INSULT_WEIGHTS.get(word, 0)
        weight = max(
            [
                builtin_weight,
                *(self.stems.get(stem, 0) for stem in _extract_stems(word)),
            ]
        )
        return (INSULT, weight) if weight else (OTHER, 1.0)

    def _clauses(self, sentence: str) -> Iterator[tuple[float, str]]:
        words = _WORD_OR_PUNCTUATION.findall(re.sub("n['’]t\\b", " not", sentence))
        state, total, start = 0, 0.0, 0
        for i, word in enumerate([*words, ","]):
            word_class, weight = self._classify(word)
            state, factor = self._machine[state][word_class]
            total += weight * factor
            if word_class == PAUSE:
                if total:
                    yield min(total, _MAX_CLAUSE_WEIGHT), " ".join(words[start:i])
                total, start = 0.0, i + 1


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if >= 0.5), ``n_clauses`` and ``worst_clause``.

    These depend only on ``text``. A text with no matching clause, such as an empty one, has a
    null ``worst_clause`` and is never predicted to be toxic.
    """
    intercept, evidence_coef, length_coef = model.coefficients
    logit = (
        intercept + evidence_coef * F.col("evidence") + length_coef * F.col("length")
    )
    logit = F.when(F.col("matched.clauses") > 0, logit).otherwise(
        F.least(logit, F.lit(-0.1))
    )
    score = 1 / (1 + F.exp(-logit))
    return unnest_rows(
        _with_features(docs, model),
        score=score,
        predicted=(score >= 0.5).cast("int"),
        n_clauses=F.col("matched.clauses"),
        worst_clause=F.col("matched.heaviest"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that ``with_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    scored = with_toxicity(nest_rows(docs, text=F.col("text")), model)
    return unnest_rows(scored.filter(F.col("predicted") == 0))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_stems: int = 1000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents with a ``toxic`` label, sampled by hash.

    Null ids and null labels are ignored. An id is toxic if any of its labels is, and duplicate
    texts count once. The ``max_stems`` most predictive stems are candidates for the lexicon.
    Unless both classes have examples, the model keeps its built-in insults and coefficients.
    """
    labelled = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = stored(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    stem_stats = _compute_stem_statistics(examples)
    stems = _prune_redundant_stems(
        examples, _select_predictive_stems(stem_stats, max_stems)
    )
    model = ToxicityModel(stems, _find_harmless_words(stem_stats))
    features = _with_features(examples, model).select("evidence", "length", "row.toxic")
    return replace(
        model, coefficients=_calibrate(np.array(sorted(features.collect()), float))
    )


def _with_features(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    match_udf = make_text_udf(
        model.weigh, "weight double, clauses int, heaviest string"
    )
    log_length = F.log1p(F.coalesce(F.length("text"), F.lit(0)))
    nested = nest_rows(docs, matched=match_udf("text"), length=log_length)
    return nested.withColumn("evidence", F.log1p("matched.weight"))


def _extract_stems(word: str) -> list[str]:
    padded = word + " "
    return [padded[:length] for length in _STEM_LENGTHS if length <= len(padded)]


def _count_stem_hits(stem_filter: frozenset[str] | None = None) -> Column:
    """Count a text's distinct words per stem, capped at ``_MAX_HITS_PER_DOCUMENT``."""

    def count_hits(text: bytes) -> list[tuple[str, int]]:
        words = set(_WORD.findall(text.decode(errors="replace").lower())).difference(
            _WORD_TO_CLASS
        )
        hits = Counter(stem for word in words for stem in _extract_stems(word))
        stems = hits if stem_filter is None else stem_filter.intersection(hits)
        return [(stem, min(hits[stem], _MAX_HITS_PER_DOCUMENT)) for stem in stems]

    return make_text_udf(
        lambda texts: list(map(count_hits, texts)), "map<string, int>"
    )("text")


def _compute_stem_statistics(examples: DataFrame) -> DataFrame:
    """Compute hit counts, the toxic-to-clean rate ``ratio`` and ``merit`` for each ``stem``.

    ``merit`` is the log-likelihood ratio minus a multiple-testing penalty, log(number of stems).
    """
    hits = examples.select("toxic", _count_stem_hits().alias("hits")).select(
        "toxic", F.explode("hits")
    )
    toxic = F.col("in_toxic")
    clean = F.col("in_clean")
    counts = stored(
        hits.groupBy(F.col("key").alias("stem")).agg(
            F.count_if("toxic").alias("toxic_texts"),
            F.sum(F.when(F.col("toxic"), F.col("value")).otherwise(0)).alias(
                "in_toxic"
            ),
            F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("value"))).alias(
                "in_clean"
            ),
        )
    )
    totals = counts.agg(F.sum(toxic), F.sum(clean), F.count("*")).first()
    total_toxic, total_clean, num_stems = (total or 1 for total in totals)

    def llr_term(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * class_total / (total_toxic + total_clean)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    return counts.withColumns(
        {
            "ratio": (toxic / total_toxic) / ((clean + 0.5) / total_clean),
            "merit": llr_term(toxic, total_toxic)
            + llr_term(clean, total_clean)
            - math.log(num_stems),
        }
    )


def _select_predictive_stems(stem_stats: DataFrame, max_stems: int) -> dict[str, float]:
    """Return weights for stems far more frequent in toxic texts, most significant first."""
    predictive = stem_stats.filter(
        f"toxic_texts > 1 AND ratio >= {_MIN_RATE_RATIO} AND merit > 0"
    )
    ranked = predictive.orderBy(F.desc("merit"), F.length("stem").desc(), "stem").limit(
        max_stems
    )
    weight = F.least(F.log("ratio") / math.log(_FULL_WEIGHT_RATIO), F.lit(1.0))
    return dict(ranked.select("stem", weight).collect())


def _find_harmless_words(stem_stats: DataFrame) -> frozenset[str]:
    """Return built-in insults that recur in clean texts and have a rate ratio below 2."""
    word_to_stem = {word: _extract_stems(word)[-1] for word in _INSULT_WEIGHTS}
    builtin_stats = stem_stats.filter(F.col("stem").isin(*word_to_stem.values()))
    harmless = {
        row.stem for row in builtin_stats.filter("in_clean > 1 AND ratio < 2").collect()
    }
    return frozenset(word for word, stem in word_to_stem.items() if stem in harmless)


def _prune_redundant_stems(
    examples: DataFrame, candidates: dict[str, float]
) -> dict[str, float]:
    """Greedily keep stems that match toxic texts not yet covered by higher-ranked stems.

    This drops harmless words that happen to appear in a heavily duplicated toxic text.
    """
    toxic_texts = (
        examples.filter("toxic")
        .select(_count_stem_hits(frozenset(candidates)))
        .collect()
    )
    hits_by_stem = defaultdict(list)
    for text_idx, (hits,) in enumerate(toxic_texts):
        for stem, count in hits.items():
            hits_by_stem[stem].append((text_idx, count))
    uncovered = [_MAX_HITS_PER_DOCUMENT] * len(toxic_texts)
    selected: dict[str, float] = {}
    for stem, weight in candidates.items():
        new_hits = [
            (text_idx, min(count, uncovered[text_idx]))
            for text_idx, count in hits_by_stem[stem]
        ]
        overlaps = any(
            stem.startswith(other) or other.startswith(stem) for other in selected
        )
        if not overlaps and sum(count for _, count in new_hits) >= _MIN_NEW_HITS:
            selected[stem] = weight
            for text_idx, count in new_hits:
                uncovered[text_idx] -= count
    return selected


def _calibrate(examples: np.ndarray) -> tuple[float, float, float]:
    """Fit logistic regression regularized toward the prior by Newton's method with step halving."""
    features = np.column_stack([np.ones(len(examples)), examples[:, :-1]])
    labels = examples[:, -1]

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = _PRIOR_STRENGTH @ (weights - _PRIOR) ** 2 / 2
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    weights = np.array(_PRIOR)
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (weights - _PRIOR)
        hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(
            _PRIOR_STRENGTH
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return tuple(weights.tolist())
