"""Test tokenization against direct tokenizer calls, and packing against best-fit decreasing."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platemark.llm import queries
from platemark.llm.packing import assemble_sequences, pack_pieces, plan_slots
from platemark.llm.tokens import tokenize_pieces
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    read_fixture_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(texts, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            yield doc_id, piece, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def best_fit_decreasing(lengths, capacity):
    bins = []
    for length in sorted(lengths, reverse=True):
        candidates = [i for i, used in enumerate(bins) if used + length <= capacity]
        if candidates:
            bins[max(candidates, key=bins.__getitem__)] += length
        else:
            bins.append(length)
    return sorted(bins)


def get_contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length), asserting contiguity."""
    lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == lengths[sequence]
        lengths[sequence] += length
    assert sorted(lengths) == list(range(len(lengths)))
    return sorted(lengths.values())


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_slot_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, first_rank, end_rank, sequence, per_sequence, offset in plan_slots(
            histogram, 24
        )
        for i in range(end_rank - first_rank)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_contiguous_sequence_lengths(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_slot_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(0)
    assert (
        len(plan_slots({n: rng.randrange(10**9) + 1 for n in range(1, 2049)}, 2048))
        < 20_000
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    # Synthetic texts that put unusual characters next to each other.
    rng = random.Random(7)
    fragments = [*"aZÉßÿ×İΣ中😀19'.,!<|@& \n\t\x1c\x85\xa0\u0301\u030c"]
    fragments += ["J", "'s", "Word", "<|endoftext|>"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    latin = " ".join(f"{chr(code)} a{chr(code)}" for code in range(33, 256))
    edge_cases = [None, "", latin, "a " * 15, "a " * 16, "long " * 50_000]
    texts = [*enumerate(random_texts + edge_cases), (None, "x"), (0, random_texts[0])]
    docs = with_conflicting_columns(documents(spark, texts), "pieces")
    result = tokenize_pieces(docs, tokenizer_path(name), max_length=16)
    assert to_multiset(result) == to_multiset(tokenize_into_pieces(texts, name, 16))


@pytest.mark.usefixtures("no_broadcasts")
def test_skewed_lengths_and_duplicate_rows_get_distinct_slots(spark):
    rng = random.Random(1)
    rows = [(doc_id, rng.randint(1, 20)) for doc_id in range(400)] + [(None, 7)] * 300
    pieces_df = make_df(spark, "doc_id bigint, length int", [*rows, (1, None), (2, 0)])
    result = pack_pieces(
        with_conflicting_columns(pieces_df, "rank", "offset"), 20
    ).collect()
    placements = [(r.sequence_id, r.offset, r.length) for r in result if r.length]
    assert get_contiguous_sequence_lengths(placements) == best_fit_decreasing(
        [length for _, length in rows], 20
    )
    assert [(r.sequence_id, r.offset) for r in result if not r.length] == [
        (None, None)
    ] * 2
    assert_conflicting_columns_preserved(result)
    assert to_multiset(pack_pieces(pieces_df.repartition(5), 20)) == to_multiset(
        pack_pieces(pieces_df, 20)
    )
    with pytest.raises(ValueError, match="longer than 19"):
        pack_pieces(pieces_df, 19)


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    pieces_df = tokenize_pieces(
        documents(spark, ["a b c d e f g", "h", "i j", None]), max_length=6
    )
    packed_df = pack_pieces(pieces_df, 6)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(row.ids) // 4 for row in sequences.values()) == [2, 6, 6]
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.offset, piece.doc_id) in zip(sequence.offsets, sequence.doc_ids)


def test_packed_fixture_documents_match_reference(spark, small_dir):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_fixture_rows(small_dir, "documents")
    ]
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in tokenize_into_pieces(texts, "word_bpe_49k.json", 2048)
    ]
    result = queries.packed_sequences(spark, small_dir).collect()
    assert to_multiset(row[:5] for row in result) == to_multiset(expected)
    lengths = get_contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in result
    )
    assert lengths == best_fit_decreasing([piece[3] for piece in expected], 2048)
