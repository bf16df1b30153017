"""Language identification by cross-parsing.

A text is greedily parsed from left to right into the longest phrases found in a language's sample,
using the sample's suffix automaton at one transition per byte. The phrase count times the bits
needed to encode a phrase's position estimates the cross entropy (Ziv and Merhav, 1993). The
language with the lowest estimate is predicted.

The cost of each segment is capped at the best language's cost plus a switch penalty of a few
phrases. A foreign passage then costs all candidates the same, so a mixed-language text is assigned
its dominant language.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platemark.llm.batches import make_text_udf
from platemark.llm.rows import nest_rows, unnest_rows

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT = r"[^\n]{1,400}"
_TEXT_SEPARATOR = b"\n"
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_SEGMENT_BYTES = 128
_LANGUAGE_SWITCH_PHRASES = 5
_LANE_BYTES = 2000
_CHUNK_BYTES = 6 * 2**20


class SuffixAutomaton(NamedTuple):
    """Accepts the substrings of a sample. ``arcs`` holds (source, byte, target) transitions."""

    arcs: np.ndarray
    sample_bytes: int

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton online (Blumer et al., 1985), with at most two states per byte."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = transitions[state][byte]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        arcs = [
            (state, *arc)
            for state, edges in enumerate(transitions)
            for arc in edges.items()
        ]
        return cls(np.array(arcs, np.int32).reshape(-1, 3), len(sample))

    def phrase_starts(self, texts: list[bytes]) -> np.ndarray:
        """Return the start offsets of the greedy phrases in the concatenated texts.

        Each text must be a single line and gets a trailing newline. That newline counts as its own
        phrase, as does any byte missing from the sample.
        """
        byte_to_symbol, table = self._parsing_table()
        stream = _TEXT_SEPARATOR.join([*texts, b""])
        padded = stream.ljust(
            -(-len(stream) // _LANE_BYTES) * _LANE_BYTES, _TEXT_SEPARATOR
        )
        states = _run_automaton(
            table.ravel(), np.frombuffer(padded.translate(byte_to_symbol), np.uint8)
        )
        return np.flatnonzero(states[: len(stream)] < table.shape[1] ** 2)

    def _parsing_table(self) -> tuple[bytes, np.ndarray]:
        """Build the byte-to-column mapping and a transition table of next-state row offsets.

        The first rows are extra states, one per column, that mark a new phrase starting with that
        byte. Every missing transition leads to one of them. Column 0 is for bytes that have no
        transitions.
        """
        sources, labels, targets = self.arcs[self.arcs[:, 1] != ord(_TEXT_SEPARATOR)].T
        is_used = np.bincount(labels, minlength=256) > 0
        byte_to_symbol = (is_used.cumsum() * is_used).astype(np.uint8)
        width = int(is_used.sum()) + 1
        table = np.empty((width + self.arcs[:, 2].max(initial=0) + 1, width), np.int32)
        table[:] = np.arange(width, dtype=np.int32) * width
        table[sources + width, byte_to_symbol[labels]] = (targets + width) * width
        table[1:width] = table[table[width, 1:] // width]
        return byte_to_symbol.tobytes(), table


@dataclass(frozen=True)
class LanguageIdModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return each text's language and confidence, a softmax over the negated phrase costs."""
        if not self.automata:
            return [(UNDETERMINED, 0.0)] * len(texts)
        normalized = _normalize_texts(texts)
        languages, automata = zip(*self.automata.items())
        # A phrase encodes a sample position or one of 256 literals, so larger samples cost more.
        phrase_bits = np.log2([automaton.sample_bytes + 256 for automaton in automata])
        ends = np.cumsum([len(text) + 1 for text in normalized])
        segment_starts = np.concatenate(
            [np.arange(*span, _SEGMENT_BYTES) for span in pairwise([0, *ends])]
        )
        bounds = np.append(segment_starts, ends[-1])
        counts = (
            np.diff(np.searchsorted(a.phrase_starts(normalized), bounds))
            for a in automata
        )
        phrase_counts = (
            np.column_stack(list(counts)) - np.isin(bounds[1:], ends)[:, None]
        )
        costs = phrase_counts * (phrase_bits / phrase_bits.max())
        costs = np.minimum(
            costs, costs.min(axis=1, keepdims=True) + _LANGUAGE_SWITCH_PHRASES
        )
        text_costs = np.add.reduceat(
            costs, np.searchsorted(segment_starts, [0, *ends[:-1]])
        )
        scores = 1 / np.exp(text_costs.min(axis=1, keepdims=True) - text_costs).sum(
            axis=1
        )
        return [
            (languages[best], score)
            for best, score in zip(text_costs.argmin(axis=1), scores)
        ]


def train_language_id_model(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    sample_bytes: int = 100_000,
    max_languages: int = 200,
) -> LanguageIdModel:
    """Build an automaton for each non-null ``lang``, using documents that contain a letter.

    About ``rows_per_language`` documents per language are sampled by hash. Their distinct lines, in
    hash order, form a sample of at most ``sample_bytes``. The model uses about 30 bytes per sample
    byte. Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    valid_docs = labelled.select("doc_id", "text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER)
    )
    doc_hash = F.xxhash64("doc_id", "text")
    counts = (
        valid_docs.groupBy("lang")
        .agg(F.approx_count_distinct(doc_hash))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    if not counts:
        return LanguageIdModel({})
    doc_count = F.create_map(*(F.lit(value) for row in counts for value in row))[
        F.col("lang")
    ]
    sampled_docs = valid_docs.filter(F.pmod(doc_hash, doc_count) < rows_per_language)

    excerpts = F.regexp_extract_all("text", F.lit(_EXCERPT), 0)
    lines = sampled_docs.select("lang", F.explode(excerpts).alias("line")).distinct()
    hash_order_window = Window.partitionBy("lang").orderBy(F.xxhash64("line"), "line")
    samples = (
        lines.withColumn(
            "filled", F.sum(F.octet_length("line") + 1).over(hash_order_window)
        )
        .filter(F.col("filled") <= sample_bytes)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("filled", "line"))).alias("lines"))
    )
    automaton_udf = make_text_udf(_build_automata, "arcs binary, sample_bytes bigint")
    model_rows = samples.select(
        "lang", automaton_udf(F.array_join("lines.line", " "))
    ).collect()
    return LanguageIdModel(
        {
            lang: SuffixAutomaton(np.frombuffer(arcs, np.int32).reshape(-1, 3), length)
            for lang, (arcs, length) in sorted(model_rows)
        }
    )


def with_language(docs: DataFrame, samples: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on ``text``.

    Texts with no letters get ``und`` with score 0, as do all texts if the model is empty. Ties are
    broken by language name, in ascending order.
    """
    identify_udf = make_text_udf(
        samples.identify, "lang string, score double", _CHUNK_BYTES
    )
    has_letter = F.col("has_letter")
    return unnest_rows(
        nest_rows(
            docs, has_letter=F.col("text").rlike(_LETTER), best=identify_udf("text")
        ),
        lang_pred=F.when(has_letter, F.col("best.lang")).otherwise(UNDETERMINED),
        score=F.when(has_letter, F.col("best.score")).otherwise(0.0),
    )


def _normalize_texts(texts: list[bytes]) -> list[bytes]:
    """Lowercase the texts, replace ASCII non-letters with spaces and collapse repeated spaces."""
    lowered = pc.utf8_lower(pa.array([text.decode(errors="replace") for text in texts]))
    encoded = lowered.cast(pa.binary()).to_numpy(zero_copy_only=False)
    padded = (
        b" " + b" \n ".join(text.translate(_LETTERS_ONLY) for text in encoded) + b" "
    )
    stream = np.frombuffer(padded, np.uint8)
    is_space = stream == ord(" ")
    return (
        stream[np.concatenate([[True], ~(is_space[1:] & is_space[:-1])])]
        .tobytes()
        .split(b"\n")
    )


def _build_automata(samples: list[bytes]) -> list[tuple[bytes, int]]:
    automata = map(SuffixAutomaton.of, _normalize_texts(samples))
    return [
        (automaton.arcs.tobytes(), automaton.sample_bytes) for automaton in automata
    ]


def _run_automaton(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the state after each symbol, starting from state 0.

    The stream is split into lanes for vectorized execution, each speculatively starting in state 0.
    Each lane is then replayed from its actual start state until it converges with the speculative
    run, usually within a few phrases.
    """
    symbols_by_step = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
    speculative_states = np.empty(symbols_by_step.shape, np.int32)
    lane_states = np.zeros(symbols_by_step.shape[1], np.int32)
    for step, lane_symbols in enumerate(symbols_by_step):
        lane_states = speculative_states[step] = table.take(lane_states + lane_symbols)
    states = speculative_states.T.ravel()

    table_view = memoryview(table)
    symbol_view = memoryview(symbols)
    state_view = memoryview(states)
    for lane_start in range(_LANE_BYTES, len(state_view), _LANE_BYTES):
        for pos in range(lane_start, lane_start + _LANE_BYTES):
            actual_state = table_view[state_view[pos - 1] + symbol_view[pos]]
            if state_view[pos] == actual_state:
                break
            state_view[pos] = actual_state
    return states
