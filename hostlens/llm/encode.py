"""Token ids of whole texts, one vocabulary lookup per word.

Texts repeat most of their words, so each task keeps the ids of the words it
has met and gives the tokenizer only the new ones. That is exact wherever a
single space or line feed always separates two tokens' texts, which holds for
tokenizers that split there before they merge. A text with two white-space
characters in a row is encoded in one piece. New words go to the tokenizer in
runs, divided by a special token that no word holds.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain

import numpy as np

#: Words kept before a task starts its collection anew.
MAX_WORDS = 1_200_000
#: New words that the tokenizer gets as one text.
RUN = 50
#: Divides the words of a text and of a run.
MARK = "\0"
_encoders: dict[str, TextEncoder] = {}


class _Numbers(dict):
    """Numbers its keys from 1 in order of first use and lists the new ones.

    Words with white space at an edge, other than one space before them, have
    number 0: they stand where white-space characters follow each other."""

    def __init__(self):
        self.new, self.last = [], 0

    def __missing__(self, word: str) -> int:
        bare = word.removeprefix(" ")
        if word != "\n" and (not bare or bare != bare.strip()):
            self[word] = 0
            return 0
        self.last += 1
        self[word] = self.last
        self.new.append(word)
        return self.last


class TextEncoder:
    """Encodes texts with the tokenizers file at ``path``, without special
    tokens, and ends each text with the id ``end``."""

    def __init__(self, path: str, end: int = 0):
        from tokenizers import Tokenizer

        self.tokenizer, self.divided = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.divided.add_special_tokens([MARK])
        self.mark = self.divided.token_to_id(MARK)
        self.end = end
        self.forget()

    def forget(self) -> None:
        #: word n has the ids first[n] to first[n + 1]
        self.numbers, self.known = _Numbers(), 1
        self.ids, self.first = np.empty(1 << 20, np.uint32), np.zeros(MAX_WORDS + 2, np.int64)

    def whole(self, text: str) -> np.ndarray:
        """The ids of a text that is encoded in one piece."""
        return np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, self.end], np.uint32)

    def learn(self) -> None:
        """Encode the words met since the last call."""
        if self.numbers.last + 2 > len(self.first):
            self.first = np.concatenate([self.first, np.zeros(self.numbers.last, np.int64)])
        words, self.numbers.new = self.numbers.new, []
        for at in range(0, len(words), 100 * RUN):
            some = words[at : at + 100 * RUN]
            runs = [MARK.join([*some[i : i + RUN], ""]) for i in range(0, len(some), RUN)]
            found = [e.ids for e in self.divided.encode_batch_fast(runs, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found)))
            marks = np.flatnonzero(ids == self.mark)
            start = self.first[self.known]
            ends = start + marks - np.arange(len(some))
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[start : ends[-1]] = np.delete(ids, marks)
            self.first[self.known + 1 : self.known + 1 + len(some)] = ends
            self.known += len(some)

    def __call__(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts as uint32, ids per text), each text's end id
        included; null reads as empty."""
        if self.numbers.last > MAX_WORDS:
            self.forget()
        numbers = []
        for text in texts:
            words = (text or "").replace("\n", "\0\n\0").replace(" ", "\0 ").split(MARK)
            numbers.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.learn()
        out = []
        for text, words in zip(texts, numbers, strict=True):
            if not words.all() or MARK in text:
                out.append(self.whole(text or ""))
                continue
            first, sizes = self.first[words], self.first[words + 1] - self.first[words]
            ends = np.cumsum(sizes)
            ids = np.full(ends[-1] + 1, self.end, np.uint32)
            ids[:-1] = self.ids[np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)]
            out.append(ids)
        return np.concatenate([*out, np.empty(0, np.uint32)]), np.array([len(x) for x in out], np.int64)


def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker and file, so that later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
