"""The array algorithms against plain Python and the tokenizer libraries."""

from __future__ import annotations

import os
import random
import string
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadpulse.llm import direct_codes, fuse_filter, packing
from roadpulse.llm.mixing import _round_group
from roadpulse.llm.suffix_sort import repeated_starts, suffix_array
from roadpulse.llm.token_counts import PieceCounter
from roadpulse.llm.words import WordEncoder

ODD_TEXTS = ["", " ", "a  b\n\n c", "it's 'S can't. World!!. o.k.?", "<|endoftext|> <s> </s>", "a <|ENDOFTEXT|> b<|EndOfText|>C D<|endoftext|>E", "é́ ΑΣ. İstanbul 漢字 😀",
             "a" * 700, " " * 77 + "x" + " " * 33, "ththththethethe the" * 30, "\x00 \x01\t", "the▁▁x  "]


def random_texts(count, letters, longest, seed=3):
    r = random.Random(seed)
    return ["".join(r.choice(letters) for _ in range(r.randint(1, longest))) for _ in range(count)]


def test_word_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + random_texts(3000, "thenaio é123'.,!\n", 80)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(path).encode(texts)] == expected


def test_word_ids_with_any_closing_punctuation_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = random_texts(5000, string.punctuation + "  aést1É²ª\u0338\u0301”\t\n", 40, seed=5)
    texts += ["it's, 'll. <|endoftext|>, a. B!", "a<|endoftext|> b.", "x=\u0338 y, \u0338", "a.\n", "a,b. 3.14. 5%"]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordEncoder(path).encode(texts)] == expected


def test_a_word_is_known_once_whatever_punctuation_closes_it():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode(["road road. Road, road###\nroad"])
    assert set(encoder._known) == {"road", ".", ",", "###"}


def test_piece_counts_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD_TEXTS + random_texts(3000, "thena io123.\n ▁", 60) + random_texts(3, "then", 4000)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert PieceCounter(path).count(texts) == [len(x) for x in library.encode(texts)]


@pytest.mark.parametrize("top", [1, 200, 60_000, 2**32 - 1])
@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_codes_give_back_any_id_and_any_range(top, n):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint32)
    codes = direct_codes.Codes(direct_codes.encode(ids))
    assert len(codes) == n and [codes[i] for i in range(n)] == ids.tolist()
    r = random.Random(n)
    for _ in range(20):
        a, b = sorted(r.choices(range(n + 1), k=2))
        assert (codes.range(a, b) == ids[a:b]).all()


@pytest.mark.parametrize("n", [0, 1, 2, 50, 30_000])
def test_filter_has_no_false_negatives_and_few_false_positives(n):
    r = np.random.default_rng(n)
    keys = r.integers(0, 2**63, n, dtype=np.uint64)
    data = fuse_filter.build(keys)
    assert fuse_filter.contains(data, keys).all()
    assert fuse_filter.contains(data, r.integers(2**63, 2**64, 20_000, dtype=np.uint64)).mean() < 0.01


def test_suffix_array_and_repeats():
    r = random.Random(5)
    for turn in range(150):
        text = "".join(r.choice(r.choice(["ab", "a", "abcdefgh"])) for _ in range(r.randint(1, 150))).encode()
        text = (text[:20] * 9)[:len(text)] if turn % 3 == 0 else text
        data = np.frombuffer(text, np.uint8)
        assert suffix_array(data, len(data) + 8).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        length = r.choice([8, 9, 16])
        seen = Counter(text[i:i + length] for i in range(len(text) - length + 1))
        expected = [i for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1]
        assert repeated_starts(data, len(data) - np.arange(len(data)), length).tolist() == expected


def test_rounding_keeps_the_words_of_a_group():
    r = np.random.default_rng(1)
    size, part = r.integers(0, 3000, 500), np.full(500, 0.37)
    rounded = _round_group(part, size, r)
    still_open = np.flatnonzero((rounded > 0) & (rounded < 1))
    assert len(still_open) <= 1
    assert abs((rounded * size).sum() - (part * size).sum()) < 1e-3


def test_filled_sequences_hold_every_token_once():
    r = random.Random(8)
    pieces = [(r.randint(1, 2047), key) for key in range(300)]
    sequences, left = packing.fill(pieces, packing.TIERS, last=True)
    assert not left
    covered = Counter()
    for tier, inside in sequences:
        assert sum(length for _, _, length in inside) <= tier
        covered.update((key, i) for key, start, length in inside for i in range(start, start + length))
    assert covered == Counter((key, i) for length, key in pieces for i in range(length))
    assert sum(sum(x[2] for x in inside) < tier for tier, inside in sequences) <= 1


def test_repeats_among_copies_that_differ_late():
    """Random pieces over few letters, with copies, shifted copies and single changed bytes."""
    made_up = np.random.default_rng(5)
    for _ in range(150):
        base = made_up.integers(0, made_up.integers(1, 5), made_up.integers(1, 300), dtype=np.uint8)
        pieces = []
        for _ in range(made_up.integers(1, 8)):
            piece = base[made_up.integers(0, len(base)):].copy()
            piece[made_up.integers(0, len(piece))] ^= made_up.integers(0, 2, dtype=np.uint8)
            pieces.append(piece.tobytes() + b"\xff")
        text, sizes = b"".join(pieces), [len(p) for p in pieces]
        room = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(text))
        length = int(made_up.choice([9, 21, 64, 130, 200]))
        strings = {}
        for i in np.flatnonzero(room >= length):
            strings.setdefault(text[i:i + length], []).append(int(i))
        expected = sorted(i for at in strings.values() if len(at) > 1 for i in at)
        assert repeated_starts(np.frombuffer(text, np.uint8), room, length).tolist() == expected
