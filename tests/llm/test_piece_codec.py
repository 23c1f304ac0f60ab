"""Piece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import os
import random

import sentencepiece

from roadpulse.llm import piece_codec

ODD_TEXTS = ["", " ", "a  b\n\n c", " a", "the▁▁x  ", "<s> </s> <unk> <0x41>", "é́ ΑΣ. İstanbul 漢字 😀", "a" * 700, "漢字仮名" * 3000,
             " " * 77 + "x" + " " * 33, "ththththethethe the" * 30, "\x00 \x01\t", "� x"]


def test_ids_and_decoded_texts_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(piece_codec, "KNOWN_WORDS", 3000)  # the table of known words starts anew now and then
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    r = random.Random(3)
    texts = ODD_TEXTS + ["".join(r.choice(letters) for _ in range(r.randint(1, 60)))
                         for letters in ("thena io123.\n ▁", "thequickbrown fox ABC-_#漢字é😀", "  a b") for _ in range(1000)]
    texts += [None, " ".join(r.choice(texts[20:]) for _ in range(20_000))]
    # Extra columns carry names that the codec uses inside.
    docs = spark.createDataFrame([(i % 500 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = piece_codec.decode(piece_codec.encode(docs, path), path).collect()
    expected = library.encode([t or "" for t in texts])
    key = lambda row: (row[0] or 0, row[1])
    assert sorted(((x.doc_id, list(x.ids), x.text) for x in rows), key=key) == sorted(
        ((i % 500 or None, ids, library.decode(ids)) for i, ids in enumerate(expected)), key=key)
    assert piece_codec.decode(piece_codec.encode(docs.limit(0), path), path).isEmpty()
