"""Word-wise encoding against the tokenizer on whole texts, on texts made up for the test."""

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulsekit.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("remembered", [0, 200, 10**6])
def test_ids_are_those_of_whole_texts(monkeypatch, remembered):
    monkeypatch.setattr(token_files, "REMEMBERED", remembered)
    draw, plain, encoder = random.Random(remembered), Tokenizer.from_file(PATH), token_files.Encoder(PATH, 2)
    pieces = ["don't", "'s", "'", "x1", "42", "Straße", "日本", "é", "é", "\U0001f44d", ".", "...", "--", "<|endoftext|>", "a", "the"]
    pieces += ["\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\n", "\t", "\r\n", "\0"]
    for _ in range(60):
        texts = ["".join(draw.choice(pieces) + draw.choice([" ", " ", " ", "", "", "  ", "\n"] if loose else [" ", ""]) for _ in range(draw.randint(0, 12))) for loose in (0, 1) * 20]
        assert encoder.encode(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert encoder.by_word


def test_known_words_are_not_encoded_again(monkeypatch):
    encoder, asked = token_files.Encoder(PATH, 2), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    plain, encoder.tokenizer = encoder.tokenizer, Counting()
    encoder.encode(["so many words, so many words, so many words"] * 50)
    assert sum(map(len, asked)) < 150


def test_time_does_not_grow_with_the_remembered_words():
    encoder = token_files.Encoder(PATH, 2)

    def seconds() -> float:
        start = time.process_time()
        for _ in range(50):
            encoder.encode(["a few words, no more"])
        return time.process_time() - start

    encoder.encode(["a few words, no more"])
    few = seconds()
    encoder.known.update((f"w{i}", b"") for i in range(1_000_000))
    assert seconds() < 10 * few + 0.2
