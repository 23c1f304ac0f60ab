"""Exact tokenizer ids of whole texts, word by word.

The lower-casing word tokenizer drops white space and never joins pieces over
it, so the ids of a text are the ids of its space-separated words in turn. Most
words of a corpus repeat: each worker keeps the ids of words it has met, and
only new ones are encoded, plain words by merging many at once and all others
by the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from roadpulse.llm.pair_merge import MergeTable, merge

# Words kept by a worker, some 150 bytes each; a full table starts anew, which changes no result.
KNOWN_WORDS = 250_000
LONGEST_KEPT = 40
CHARACTERS_AT_ONCE = 1_000_000
_LETTER = r"a-zß-öø-ÿ"
_LETTER_LINES = re.compile(f"^[{_LETTER}]+$", re.MULTILINE)
# Punctuation between a letter or digit and a space. The letter is looked for last, as that search is faster.
_CLOSING = re.compile(rf"[!-/:-@\[-`{{-~](?<=[{_LETTER}0-9].)[!-/:-@\[-`{{-~]*(?= |\Z)")


class WordEncoder:
    """Ids of texts under a tokenizer file whose tokens never span white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            written = json.load(file)
        # Special strings count only as they are written, so they are never lower-cased here.
        self._special = [_ascii_lower(token["content"]) for token in written["added_tokens"]]
        model = written["model"]
        vocabulary = model["vocab"]
        self._merges = _merge_table(vocabulary, model["merges"])
        suffix = model["end_of_word_suffix"] or ""
        self._byte = np.array([vocabulary[c] for c in _byte_characters()], np.int32)
        self._last_byte = np.array([vocabulary[c + suffix] for c in _byte_characters()], np.int32)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        out, some, size = [], [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size > CHARACTERS_AT_ONCE:
                out += self._encode_some(some)
                some, size = [], 0
        return out + self._encode_some(some)

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        split = [self._split(t) for t in texts]
        known = self._known
        new = set().union(*split).difference(known)
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = set().union(*split)
        known.update(self._encode_words(new))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for w in new:
            if len(w) > LONGEST_KEPT:
                del known[w]
        return ids

    def _split(self, text: str) -> list[str]:
        """Lower-cased words, closing punctuation apart, as it has ids of its own.

        In a text with a special string in any case, words keep their
        punctuation, and those with such a string stay as they are.
        """
        lower = _ascii_lower(text).replace("\n", " ")
        if any(s in lower for s in self._special):
            written = text.replace("\n", " ").split(" ")
            return [w if any(s in small for s in self._special) else small
                    for w, small in zip(written, lower.split(" "))]
        return _CLOSING.sub(r" \g<0>", lower).split(" ")

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        letters = _LETTER_LINES.findall("\n".join(words))
        ids = self._encode_letters(letters)
        rest = list(words.difference(letters))
        for w, e in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            ids[w] = np.array(e.ids, "<u4").tobytes()
        return ids

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """Words of small Latin letters are one unit each: merge all of them together."""
        if not words:
            return {}
        lines = np.frombuffer("\n".join([*words, ""]).encode("utf-8"), np.uint8)
        ends = np.flatnonzero(lines == ord("\n"))
        letters, lengths = lines[lines != ord("\n")], np.diff(ends, prepend=-1) - 1
        symbols = self._byte[letters]
        last = np.cumsum(lengths) - 1
        symbols[last] = self._last_byte[letters[last]]
        ids, counts = merge(symbols, lengths, self._merges)
        data, stops = ids.astype("<u4").tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
        return {w: data[a:b] for w, a, b in zip(words, stops, stops[1:])}


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process; its known words serve all its tasks."""
    return WordEncoder(path)


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from code point 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _merge_table(vocabulary: dict[str, int], merges: list) -> MergeTable:
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    return MergeTable([vocabulary[a] for a, _ in pairs], [vocabulary[b] for _, b in pairs],
                      range(len(pairs)), [vocabulary[a + b] for a, b in pairs])


def _ascii_lower(text: str) -> str:
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
