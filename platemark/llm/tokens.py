"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from platemark.llm.batches import make_text_udf

ID_BYTES = 4

_DEFAULT_VOCABULARY = "word_bpe_49k.json"
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 200
_CHUNK_BYTES = 5 * 2**20

# Preprocessing config of tokenizers that lowercase, drop whitespace and encode words independently.
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_WORD_END = "</w>"
_SPECIAL_TOKEN = re.compile(r"<\S+>")
# For words of these letters, preprocessing only lowercases and splits off this trailing punctuation.
_ACCENTED = "".join(filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1))))
_CLOSING_PUNCTUATION = '.,;:!?)"%&*#$'


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    ``tokenizer_path`` is the local path of a ``tokenizers`` file and defaults to
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``. Only a text's last piece can be shorter than the
    limit. A null or empty text yields one piece containing just the EOS id. Duplicate rows yield
    duplicate pieces.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``ids`` (packed little-endian unsigned 32-bit integers).
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY
    )
    config_json = Path(path).read_text("utf-8")
    encoder = (_WordEncoder if _is_word_level(json.loads(config_json)) else _Encoder)(
        config_json
    )
    eos = _pack_ids([eos_id])
    piece_bytes = max_length * ID_BYTES

    def tokenize_batch(texts: list[bytes]) -> list[list[bytes]]:
        encoded = (
            ids + eos
            for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
        )
        return [
            [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
            for ids in encoded
        ]

    pieces = make_text_udf(tokenize_batch, "array<binary>", _CHUNK_BYTES)(
        F.make_valid_utf8("text")
    )
    tokenized = docs.select("doc_id", pieces.alias("pieces"))
    return tokenized.select(
        "doc_id", F.posexplode_outer("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * max_length).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_with_dedup(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return packed token ids for every text, encoding each distinct value only once."""
    dict_array = texts.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _is_word_level(config: dict) -> bool:
    return (
        all(config[name] == expected for name, expected in _WORD_LEVEL_CONFIG.items())
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and all(
            _SPECIAL_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )


class _Encoder:
    """Encodes texts as packed token ids, building the tokenizer once per task."""

    def __init__(self, config_json: str):
        self._definition = config_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array(
            [_pack_ids(encoding.ids) for encoding in encodings], pa.binary()
        )


class _WordEncoder(_Encoder):
    """Equivalent encoder for word-level tokenizers that caches the token ids of plain words."""

    def __init__(self, config_json: str):
        super().__init__(config_json)
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def encode(self, texts: pa.Array) -> pa.Array:
        runs = pc.ascii_split_whitespace(texts)
        ids = _encode_with_dedup(runs.flatten(), self._encode_runs)
        return pc.binary_join(pa.ListArray.from_arrays(runs.offsets, ids), b"")

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(runs, ascii_letters + _ACCENTED)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, _CLOSING_PUNCTUATION), "")
        words = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(runs, _CLOSING_PUNCTUATION)), ""
        )
        fallback_ids = _encode_with_dedup(
            pc.if_else(is_plain, suffixes, runs), super().encode
        )
        return pc.binary_join_element_wise(
            _encode_with_dedup(words, self._recall), fallback_ids, b""
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct plain words, caching new words until the cache is full."""
        # This argument order builds the hash table on the current batch, not the whole cache.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        uncached = words.filter(is_miss)
        ids = pa.concat_arrays(
            [self._ids, self._merge(uncached.to_numpy(zero_copy_only=False))]
        )
        self._words = pa.concat_arrays([self._words, uncached])[:_WORD_CACHE_SIZE]
        self._ids = ids[:_WORD_CACHE_SIZE]
        return ids.take(cache_indices)

    def _merge(self, words: np.ndarray) -> pa.Array:
        """Encode words in batches with ``_bare_model`` and split the ids at word boundaries."""
        tokenizer, is_word_end = self._bare_model
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = ([" ".join(words[i : i + _WORDS_PER_CALL])] for i in starts)
        ids = np.array(
            [
                id
                for batch in batches
                for id in tokenizer.encode_batch_fast(batch)[0].ids
            ],
            "<u4",
        )
        offsets = np.append(
            0, (np.flatnonzero(is_word_end[ids]) + 1) * ID_BYTES
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    @cached_property
    def _bare_model(self) -> tuple[Tokenizer, np.ndarray]:
        """A tokenizer that skips expensive preprocessing, and an end-of-word mask by token id."""
        tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocabulary = tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        is_word_end[
            [id for token, id in vocabulary.items() if token.endswith(_WORD_END)]
        ] = True
        return tokenizer, is_word_end
