"""Tests that word-by-word encoding produces the same token IDs as the tokenizers library."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from remitlake.llm import tokens
from tests.llm.corpus import generate_edge_case_texts, library_ids, generate_prose

LATIN_LETTERS = [chr(code) for code in range(0x300) if chr(code).isalpha()]


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_token_ids_match_library(request, monkeypatch, name):
    monkeypatch.setattr(tokens, "_WORDS_AT_ONCE", 1_000)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 500)
    path = request.getfixturevalue(name)
    texts = [
        *generate_edge_case_texts(8_000, 14),
        *[f"{c} a{c}b {c}{c}.\n{c}" for c in LATIN_LETTERS],
        generate_prose(1, 3_000),
    ]
    encoder = tokens.Encoder(Path(path).read_text())
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library_ids(path, text) for text in texts
    ]
    assert 0 < len(encoder._remembered) <= 1_500


def test_appends_eos_token_to_each_text_in_sliced_array(byte_tokenizer):
    encoder = tokens.Encoder(Path(byte_tokenizer).read_text())
    texts = pa.array(["skipped", "", "a b", ""])
    assert encoder.encode(texts[1:], 2).to_pylist() == [
        [2],
        [*library_ids(byte_tokenizer, "a b"), 2],
        [2],
    ]
    assert encoder.encode(texts[:0], 2).to_pylist() == []


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding(byte_tokenizer):
    config = json.loads(Path(byte_tokenizer).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = generate_edge_case_texts(300, 14)
    config_json = json.dumps(config)
    expected = Tokenizer.from_str(config_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert tokens.Encoder(config_json).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]
