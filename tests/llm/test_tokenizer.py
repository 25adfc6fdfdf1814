"""Test the fast encoder's token IDs against the reference `tokenizers` library."""

import os
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise.llm.tokenizer import DEFAULT_FILE, Tokenizer

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ​　aZé9٣.'☃𝒳中\0",
    "'s",
    "'LL",
    "<|endoftext|>",
    "the",
    "  ",
]


def load_reference_tokenizer(filename: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], filename))
    )


@pytest.fixture(scope="module")
def both():
    return Tokenizer().encoder(), load_reference_tokenizer(DEFAULT_FILE)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_token_ids_match_reference(both, text):
    encode, reference = both
    assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_full_vocabulary_and_long_runs_match_reference(both):
    encode, reference = both
    vocabulary = "\n".join(
        reference.decode_batch(
            [[token_id] for token_id in range(reference.get_vocab_size())]
        )
    )
    for text in (vocabulary, "ab" * 50_000, " " * 100_000 + "x"):
        assert (
            encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_supports_other_tokenizer_formats(both):
    text = "Some  Words <|endoftext|>"
    expected = (
        load_reference_tokenizer("word_bpe_49k.json")
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert Tokenizer("word_bpe_49k.json").encoder()(text).tolist() == expected
    ordinary_ids = Tokenizer().encoder(special_tokens=False)(text).tolist()
    assert (
        Tokenizer("byte_bpe_50k.tiktoken").encoder()(text).tolist()
        == ordinary_ids
        != both[0](text).tolist()
    )
