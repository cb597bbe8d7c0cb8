"""Produce the same token ids as the tokenizers library at a fraction of the cost.

A BPE tokenizer first splits text into pre-tokens (runs of letters, digits or other symbols) and
never merges across them. Text can therefore be split wherever a pre-token must end regardless of
what follows, and a word between two such boundaries has the same ids in any context. The library
is called once per distinct word, and texts are assembled from the results with array operations.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from remitlake.llm.batches import byte_lookup_table, flatten_to_bytes, cache_per_worker

_WORDS_AT_ONCE = 2**20
_REMEMBERED_WORDS = 300_000
_MAX_CACHED_WORD_BYTES = 32

_WORD_SEPARATORS = byte_lookup_table(b" \n")
_PUNCTUATION = byte_lookup_table(b".,;:!?")
_ALPHANUMERIC = byte_lookup_table((string.ascii_letters + string.digits).encode())
# UTF-8 encodings of the non-ASCII characters that are whitespace in any Unicode version.
_UNICODE_SPACES = [
    chr(code).encode()
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code == 0x180E
]

# Normalizer and pre-tokenizer pipelines that are known to process each word independently.
_RUN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PER_WORD_PIPELINES = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _RUN_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, tokenizer: str) -> Callable[[], "Encoder"]:
    """Return a callable that gives tasks an :class:`Encoder`; executors do not need the tokenizer file."""
    return cache_per_worker(spark, Encoder, Path(tokenizer).read_text(encoding="utf-8"))


def _supports_per_word_encoding(config: dict) -> bool:
    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config[component]
            else []
        )

    def is_context_independent(token: dict) -> bool:
        uses_context = any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return not uses_context and bool(re.fullmatch(r"<[\w|/]+>", token["content"]))

    steps = get_steps("normalizer", "normalizers") + get_steps(
        "pre_tokenizer", "pretokenizers"
    )
    is_known_pipeline = any(
        len(steps) == len(pipeline)
        and all(spec.items() <= step.items() for spec, step in zip(pipeline, steps))
        for pipeline in _PER_WORD_PIPELINES
    )
    is_deterministic = not config["model"].get("dropout")
    return (
        is_known_pipeline
        and is_deterministic
        and all(map(is_context_independent, config["added_tokens"]))
    )


class Encoder:
    """Encode text without special tokens, truncation or padding.

    If the tokenizer pipeline is not recognized, texts are encoded whole, which is still exact but slower.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._wordwise = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._remembered: dict[str, bytes] = {}
        self._spelling = self._latin_spelling() if self._wordwise else {}
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_one_run = re.compile(
            f" ?[{letters}]+" if letters else "(?!)"
        ).fullmatch
        self.id_type = np.min_scalar_type(self._tokenizer.get_vocab_size())

    def _latin_spelling(self) -> dict[int, str]:
        """Build a translation table from a leading space and each Latin letter to its pre-tokenized form."""

        def pre_tokenize(text: str) -> list[str]:
            normalizer = self._tokenizer.normalizer
            text = normalizer.normalize_str(text) if normalizer is not None else text
            return [
                pre_token
                for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        pre_tokens_by_code = {
            code: pre_tokenize(chr(code))
            for code in range(0x250)
            if chr(code).isalpha()
        }
        translation_table = {
            code: parts[0]
            for code, parts in pre_tokens_by_code.items()
            if len(parts) == 1
        }
        return {ord(" "): pre_tokenize(" a")[0].removesuffix("a")} | translation_table

    def encode_text(self, text: str) -> list[int]:
        """Encode a single text with the tokenizers library, bypassing the word cache."""
        if self._is_one_run(text):
            return [token.id for token in self._merge(text.translate(self._spelling))]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the sorted offsets in UTF-8 ``data`` that no token can span, including ``text_offsets``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._wordwise:
            offsets = np.flatnonzero((_WORD_SEPARATORS | _PUNCTUATION)[data[1:]]) + 1
            prev = data[offsets - 1]
            is_boundary[offsets] = np.where(
                _WORD_SEPARATORS[data[offsets]], prev > ord(" "), _ALPHANUMERIC[prev]
            )
            after_multibyte = offsets[prev >= 0x80]
            for space in _UNICODE_SPACES:
                matches = after_multibyte
                for lookback, byte in enumerate(reversed(space), start=1):
                    matches = matches[data[matches - lookback] == byte]
                is_boundary[matches] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.ListArray:
        """Encode ``texts``, which must be non-null, appending ``end_id`` to each if it is given."""
        data, text_offsets = flatten_to_bytes(texts)
        bounds = self.word_bounds(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        chunks = [
            words[start : start + _WORDS_AT_ONCE]
            for start in range(0, len(bounds), _WORDS_AT_ONCE)
        ]
        packed, word_offsets = flatten_to_bytes(
            pa.concat_arrays([self._packed_ids(chunk) for chunk in chunks])
        )
        ids = packed.view(np.int32)
        offsets = word_offsets[np.searchsorted(bounds, text_offsets)] // 4
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value of packed 32-bit integers."""
        if len(self._remembered) > _REMEMBERED_WORDS:
            # Frequent words are cached early, so evict the newer half.
            self._remembered = dict(
                islice(self._remembered.items(), _REMEMBERED_WORDS // 2)
            )
        dict_encoded = words.dictionary_encode()
        get_cached = self._remembered.get
        packed = [
            get_cached(word) or self._learn(word)
            for word in dict_encoded.dictionary.to_numpy(False)
        ]
        return pa.array(packed, pa.large_binary()).take(dict_encoded.indices)

    def _learn(self, word: str) -> bytes:
        packed = array("i", self.encode_text(word)).tobytes()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self._remembered[word] = packed
        return packed

    @cached_property
    def _token_bytes(self) -> pa.Array:
        # Byte-level BPE maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        non_printable = sorted({*range(256)} - {*printable})
        to_latin1 = dict(enumerate(non_printable, start=256))
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        token_bytes = [
            (
                added_tokens[token_id].content.encode()
                if token_id in added_tokens
                else self._tokenizer.id_to_token(token_id)
                .translate(to_latin1)
                .encode("latin-1")
            )
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        return pa.array([*token_bytes, b""], pa.large_binary())

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode byte-level ``ids`` into bytes and per-token offsets. Unknown ids produce no bytes."""
        unknown_index = len(self._token_bytes) - 1
        return flatten_to_bytes(
            self._token_bytes.take(np.minimum(ids.astype(np.uint32), unknown_index))
        )
