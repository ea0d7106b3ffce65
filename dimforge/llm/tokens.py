"""Token ids of whole texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

from tokenizers import Tokenizer

# A space before one of these bytes always starts a new token: the byte begins a
# visible character, never white space of any alphabet.
_UNSAFE = rb"\x00-\x20\x7f-\xc2\xe1-\xe3"
_SAFE_SPLIT = re.compile(rb"(?= [^" + _UNSAFE + rb"])")
_UNSAFE_START = re.compile(rb"[" + _UNSAFE + rb"]|$")
#: Entries kept per worker process; words beyond it are encoded again when met.
CACHE_ENTRIES = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PieceEncoder(dict):
    """Encodes texts word by word, remembering each word's ids as bytes.

    Byte-level BPE never merges across the boundary before a space and a
    visible character, so joining the words' ids gives the ids of the text.
    Texts with other white space before words are cut at the safe spaces only.
    The vocabulary's special tokens count as such inside texts, unless ``plain``.
    """

    def __init__(self, path: str, plain: bool = False):
        super().__init__()
        self.entries = CACHE_ENTRIES
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        special = {} if plain else {t.content.encode(): i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {t: array("I", [i]).tobytes() for t, i in special.items()}
        self.cuts = re.compile(b"(%s)" % b"|".join(map(re.escape, sorted(special, key=len, reverse=True))))
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.space = self.letters[32]
        self.newline = self._word(self.letters[10])
        self.marks = {m: self._word(m.decode()) for m in (b".", b",")}

    def __missing__(self, word: bytes) -> bytes | None:
        """Ids of a space and ``word``; None if the space may belong to other white space."""
        if len(self) >= self.entries:
            self.clear()
        if word.isalpha():  # ASCII letters only
            ids = self._word(self.space + word.decode())
        elif word[-1:] in self.marks and word[:-1].isalpha():
            ids = self._word(self.space + word[:-1].decode()) + self.marks[word[-1:]]
        else:
            ids = None if _UNSAFE_START.match(word) else self._encode(b" " + word)
        self[word] = ids
        return ids

    def _word(self, letters: str) -> bytes:
        """Ids of one pre-token in the vocabulary's letters."""
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def _encode(self, piece: bytes) -> bytes:
        mark = self.marks.get(piece[-1:], b"")
        word = piece[:-1] if mark else piece
        if word.decode("utf-8", "replace").removeprefix(" ").isalpha():
            return self._word(word.decode("latin-1").translate(self.letters)) + mark
        line, newline, rest = piece.partition(b"\n")
        if newline and line[-1:] in self.marks and rest[:1].isalnum():
            return self._encode(line) + self.newline + self._encode(rest)
        return array("I", self.tokenizer.encode(piece.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers; none for None and ''."""
        if not text:
            return b""
        if any(map(text.__contains__, self.special)):
            return b"".join(self.special[p] if p in self.special else self._plain(p) for p in self.cuts.split(text))
        return self._plain(text)

    def _plain(self, text: bytes) -> bytes:
        head, *rest = text.split(b" ")
        try:
            return (self._encode(head) if head else b"") + b"".join(map(self.__getitem__, rest))
        except TypeError:
            return b"".join(self._part(p) for p in _SAFE_SPLIT.split(text))

    def _part(self, piece: bytes) -> bytes:
        if piece[:1] == b" " and b" " not in piece[1:]:
            ids = self[piece[1:]]
            if ids is not None:
                return ids
        return self._encode(piece) if piece else b""


@lru_cache(maxsize=2)
def piece_encoder(path: str, plain: bool = False) -> PieceEncoder:
    """One encoder per worker process and vocabulary file."""
    return PieceEncoder(path, plain)


def text_slices(texts: list[bytes], size: int = 1 << 20) -> Iterator[slice]:
    """Consecutive runs of texts, each of about ``size`` bytes or a single longer text."""
    begin = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(begin, i)
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))
