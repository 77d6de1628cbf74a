"""Encoding whole texts with a tokenizer file, each distinct word once per worker.

Both vocabularies split a text at its white space before they merge characters, so the ids of
a text are the ids of its words, each with the space or line break before it.  Workers keep the
ids of words they have met, which saves most of the tokenizer's work.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

# Words whose ids a worker keeps; the memory starts anew when it is full.
KEPT_WORDS = 1_500_000

# White space that a tokenizer may join across a word's border, and what every such text has.
_RUN = re.compile(r"\s\s(?:\s|$)|[^\S\n]\s|\n[^\S\n]")
_HINTS = ["  ", " \n", "\n ", "\n\n\n", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n")]

# Marks that a tokenizer never joins with the letters before them.
_MARKS = ".,;:!?%$#&*|"

# Byte-level vocabularies write bytes as printable characters: most stand for themselves, the others follow from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordEncoder:
    """Ids of texts, equal to encoding each text at once without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._ends: dict[str, bytes] = {}
        self._line = self._whole(["\n"])[0]
        # Vocabularies with a normalizer drop white space, others join a space with the word behind it.
        self._space = "" if self._tokenizer.normalizer else chr(_BYTES[32])

    def _whole(self, texts: list[str]) -> list[bytes]:
        coded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in coded]

    def _learn_letters(self, words: list[str]) -> list[str]:
        """Learn words of letters, some behind a line break, by merging alone; returns those left to the whole tokenizer."""
        text = " ".join(words).replace("\n", "")
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
            if len(plain := text.split(" ")) != len(words) or not all(map(str.isalpha, plain)):
                return words
        merged, known, space = self._model.tokenize, self._known, self._space
        for word, coded in zip(words, text.split(" ")):
            if not coded.isascii():
                coded = coded.encode().decode("latin-1").translate(_BYTES)
            if word[0] == "\n":
                known[word] = self._line + array("I", [t.id for t in merged(coded)]).tobytes()
            else:
                known[word] = array("I", [t.id for t in merged(space + coded)]).tobytes()
        return []

    def _learn(self, words: set[str]) -> None:
        """Ids of new words; marks behind a word of letters are encoded apart from it."""
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        known, ends = self._known, self._ends
        letters, others, parts = set(), [], []
        for word in words:
            stem = word.rstrip(_MARKS)
            # Letters of later scripts may be unknown to one of the libraries.
            if (stem[1:] if stem[:1] == "\n" else stem).isalpha() and (stem.isascii() or max(stem) < "\u0530"):
                if stem not in known:
                    letters.add(stem)
                if len(stem) < len(word):
                    parts.append((word, stem, word[len(stem) :]))
            else:
                others.append(word)
        others += self._learn_letters(list(letters)) if letters else []
        known.update(zip(others, self._whole([w if w[:1] == "\n" else " " + w for w in others])))
        new = list({end for _, _, end in parts if end not in ends})
        ends.update(zip(new, self._whole(new)))
        for word, stem, end in parts:
            known[word] = known[stem] + ends[end]

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype=np.uint32)
        if text[0].isspace() or (text[-1].isspace() or any(map(text.__contains__, _HINTS))) and _RUN.search(text):
            return np.frombuffer(self._whole([text])[0], dtype=np.uint32)
        # A line break before the text lets its first word be looked up like any other.
        words = ("\n" + text.replace("\n", " \n")).split(" ")
        ids = list(map(self._known.get, words))
        try:
            joined = b"".join(ids)
        except TypeError:  # new words have no ids yet
            self._learn({w for w, own in zip(words, ids) if own is None})
            known = self._known
            joined = b"".join([own if own is not None else known[w] for w, own in zip(words, ids)])
        return np.frombuffer(joined, dtype=np.uint32)[len(self._line) // 4 :]


@lru_cache(maxsize=4)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; later tasks of the worker use it again."""
    return WordEncoder(path)


def release_encoders() -> None:
    """Free the words that earlier tasks of this worker kept, before work that needs the memory."""
    encoder.cache_clear()


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
