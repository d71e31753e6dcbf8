"""Exact token ids at the price of one encoding per distinct piece of text.

A text is cut before every space or line feed that follows a visible
character. Neither tokenizer family used here merges across such a place, so
the ids of a text are the ids of its pieces in order, and pieces repeat so often
that a worker's cache answers for most of them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

from tokenizers import Tokenizer, pre_tokenizers

# A cut is safe only between a visible character and white space.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
# Marks behind a word are a pre-token of their own; apostrophes are left out
# because contractions have rules of their own.
MARKS = ".,;:!?*$%&#"
# Letters below this code point have had the same properties in every version
# of Unicode that the libraries may be built with.
STABLE_LETTERS = "ɐ"
CACHED_PIECES = 800_000


def cut_at_spaces(text: str) -> list[str]:
    """The text cut before every space and line feed."""
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class _SpaceBeforeCut(Exception):
    """A piece ends in white space, so the simple cut was not a safe one."""


def pack_ids(ids: list[int]) -> bytes:
    """Ids as unsigned 32-bit integers in the machine's (little-endian) order."""
    return array("I", ids).tobytes()


class PieceTable(dict):
    """Value of each piece of text: ``measure`` of its token ids.

    ``measure`` must turn concatenation of ids into ``+`` (a length, packed
    bytes). A full table stops learning, as frequent pieces come early; it
    starts over from ``frequent`` once it has missed four times its own size.
    """

    def __init__(self, tokenizer: str, measure: Callable[[list[int]], object],
                 frequent: dict | None = None, limit: int = CACHED_PIECES):
        super().__init__(frequent or {})
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.lowers = self.tokenizer.normalizer is not None
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.measure, self.frequent, self.limit = measure, frequent or {}, limit
        self.line_feed = measure(self.encode("\n"))
        self.missed = 0

    def encode(self, piece: str) -> list[int]:
        word = piece[1:] if piece[:1] == " " else piece
        if word.isalpha() and max(word) < STABLE_LETTERS:
            # One pre-token: the model alone gives its ids.
            if self.lowers:
                piece = word = word.lower()
            if word.isalpha():
                mapped = (piece.replace(" ", "Ġ") if piece.isascii()
                          else self.as_bytes.pre_tokenize_str(piece)[0][0])
                return [token.id for token in self.tokenizer.model.tokenize(mapped)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def __missing__(self, piece: str):
        if piece[-1:].isspace():
            raise _SpaceBeforeCut
        word = piece.rstrip(MARKS)
        if piece[:1] == "\n" and piece[1:].rstrip(MARKS).isalpha():
            value = self.line_feed + self[piece[1:]]
        elif len(word) < len(piece) and word.removeprefix(" ").isalpha() and (
                not self.lowers or word.lower().removeprefix(" ").isalpha()):
            # In lower case, a letter such as İ can end in a mark that joins those behind it.
            value = self[word] + self[piece[len(word):]]
        else:
            value = self.measure(self.encode(piece))
        if len(self) < self.limit:
            self[piece] = value
        else:
            self.missed += 1
            if self.missed > 4 * self.limit:
                self.clear()
                self.update(self.frequent)
                self.missed = 0
        return value

    def values_of(self, text: str) -> list:
        """Values of the pieces of a text, in order."""
        if "\0" not in text:
            try:
                return list(map(self.__getitem__, cut_at_spaces(text)))
            except _SpaceBeforeCut:
                pass
        *pieces, last = SAFE_CUT.split(text)
        return [*map(self.__getitem__, pieces), self.measure(self.encode(last))]


# Tables outlive a task: workers are reused, and so is what they have learned.
_tables: dict[object, PieceTable] = {}


def worker_table(key: object, make: Callable[[], PieceTable]) -> PieceTable:
    """This worker's table for ``key``; only the last one asked for is kept."""
    if key not in _tables:
        _tables.clear()
        _tables[key] = make()
    return _tables[key]


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, to be sent to the workers with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()
