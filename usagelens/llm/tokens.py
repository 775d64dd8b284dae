"""Token ids of whole texts by a public tokenizer file, each distinct word encoded once."""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

# Symbols that start a token of their own after a letter; the apostrophe, which may join "'s" to a word, is left out.
_SYMBOLS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_BEFORE_SPACE = re.compile(r"(?<=\S)(?=[ \n]\S)")
# A space or newline, letters that normalisation neither joins nor parts, and such symbols.
_PLAIN = re.compile(rf"([ \n]?)([A-Za-zÀ-ÖØ-öø-įı-ſЀ-ҁҊ-ӿ]+)([{re.escape(_SYMBOLS)}]*)")


def tokenizer_spec(name_or_path: str) -> str:
    """Contents of a tokenizer file: a path, or a name in the folder that TOKENIZER_DIR names.

    The driver reads the file and Spark ships its contents with the tasks, so
    executors need no copy of it.
    """
    path = name_or_path
    if not os.path.exists(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name_or_path)
    with open(path, encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks use again with the common parts that it remembers."""
    return WordEncoder(spec)


class _UnsafeCut(Exception):
    """A part was cut beside more white space, where joined ids may differ from those of the whole."""


class _Parts(dict):
    """The ids of text parts, each learned when it is first looked up."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__({"": b""})
        self.learn = learn

    def __missing__(self, part: str) -> bytes:
        self[part] = ids = self.learn(part)
        return ids

    def forget(self, keep: int) -> None:
        """Keeps only the first so many parts: common ones are met early, and rare ones take most of the space."""
        first = dict(islice(self.items(), keep))
        self.clear()
        self.update(first)


class _Letters(dict):
    """What the vocabulary writes for each letter, by code point, learned when it is first looked up."""

    def __init__(self, written: Callable[[str], str]):
        super().__init__()
        self.written = written

    def __missing__(self, code: int) -> str:
        self[code] = text = self.written(chr(code))
        return text


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Neither byte-level nor word-level vocabularies merge over a single space or
    newline between two visible characters, nor between a letter and a symbol
    after it.  A text may therefore be cut there, and the ids of its parts
    joined are the ids of the whole.  Parts repeat, so their ids are remembered.
    ``keep`` bounds the remembered parts; past it, ``forget`` leaves the first
    eighth, which changes speed only.  Texts that hold an added token, such as
    the one for the end of a text, are left to the tokenizer, which gives it its
    own id.
    """

    def __init__(self, spec: str, keep: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenize = self.tokenizer.model.tokenize
        self.keep = keep
        self.known, self.tails = _Parts(self._learned), _Parts(lambda tail: self._joined([tail]))
        normalizer = self.tokenizer.normalizer
        self.normal = normalizer.normalize_str if normalizer else str
        # A token that is looked for in normalised text may be in any text.
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = ["" if token.normalized and normalizer else token.content for token in added]
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = _Letters(lambda letter: self.split(self.normal(letter))[0][0])
        self.before = {"": "", "\n": "", " ": self.split(self.normal(" a"))[0][0][:-1]}
        self.newline = self._joined(["\n"])
        self.lower = self.letters[ord("A")] == "a"

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, one text at a time; a null or empty text has none."""
        for text in texts:
            text = text or ""
            if len(self.known) > self.keep:
                self.forget()
            if any(token in text for token in self.added):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                yield struct.pack(f"<{len(ids)}I", *ids)
            elif "\0" in text:
                yield self._joined(_BEFORE_SPACE.split(text))
            else:
                try:
                    parts = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
                    yield b"".join(map(self.known.__getitem__, parts))
                except _UnsafeCut:
                    yield self._joined(_BEFORE_SPACE.split(text))

    def forget(self) -> None:
        """Forgets most parts; called after a task's last text, so that idle workers hold little memory."""
        self.known.forget(self.keep // 8)
        self.tails.forget(self.keep // 8)

    def _learned(self, part: str) -> bytes:
        plain = _PLAIN.fullmatch(part)
        if plain:
            before, word, tail = plain.groups()
            if tail:
                return self.known[before + word] + self.tails[tail]
            if self.lower or not word.isascii():
                word = word.translate(self.letters)
            ids = [t.id for t in self.tokenize(self.before[before] + word)]
            found = struct.pack(f"<{len(ids)}I", *ids)
            return self.newline + found if before == "\n" else found
        if part[1:2].isspace() or part[-1:].isspace():
            raise _UnsafeCut
        return self._joined([part])

    def _joined(self, parts: list[str]) -> bytes:
        """The library's own steps one by one, which spares it the offsets that nobody reads."""
        normal, split, tokenize = self.normal, self.split, self.tokenize
        ids = [t.id for part in parts for word, _ in split(normal(part)) for t in tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)
