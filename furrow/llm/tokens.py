"""Token ids of whole texts by a public tokenizer file, fast enough for a corpus.

The tokenizers used here cut a text before white space, and between letters
and other signs, before they look for subwords. So the ids of a text are those
of such chunks put together. Chunks repeat, and workers remember their ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Letters that only lower-casing changes when a text is normalised.
_LETTERS = r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]"
#: White space with the word behind it: its letters if an ASCII sign ends them, or else all up to the next space.
_CHUNKS = re.compile(rf"[ \t\n\r]*(?:{_LETTERS}++(?![^\x00-\x7f])|[^ \t\n\r]+)|[ \t\n\r]+").findall
#: The parts of a chunk without white space.
_WORDS = re.compile(rf"{_LETTERS}++(?![^\x00-\x7f])|[^ \t\n\r]+").findall
_PLAIN = re.compile(f"{_LETTERS}+").fullmatch
#: The same as Latin-1 bytes.
_RARE_BYTES = b"\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"
#: White space besides blank, tab, newline and carriage return: such a text is encoded whole.
_RARE_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]").search


class Memory(dict):
    """Values by key that a subclass makes in ``make``; the least used are forgotten.

    When ``most`` are held, they become the old generation, from which what
    is asked for again returns, and the generation before goes.
    """

    most = 250_000

    def __init__(self) -> None:
        super().__init__()
        self.old: dict = {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


def byte_signs() -> dict[int, str]:
    """The sign by which byte-level vocabularies write each byte: itself if it prints, else from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


_SIGNS = byte_signs()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(Memory):
    """Ids of texts as bytes: little-endian unsigned 32-bit numbers.

    Also the memory of encoded chunks. A text that holds the string of an added
    token, such as ``<|endoftext|>``, is encoded whole and gets that token's id.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        parts = json.loads(definition)
        self.added = [token["content"] for token in parts["added_tokens"]]
        # Plain words skip normalising and splitting, in the two forms whose rules are known here.
        self.lower = "Lowercase" in json.dumps(parts["normalizer"])
        self.direct = self.lower or parts["normalizer"] is None and parts["pre_tokenizer"]["type"] == "ByteLevel"

    def make(self, chunk: str) -> bytes:
        word = chunk if self.lower else chunk[chunk[0] == " ":]
        if self.direct and _PLAIN(word):
            piece = word.lower() if self.lower else chunk
            signs = (piece.replace(" ", _SIGNS[32]) if piece.isascii()
                     else piece.encode().decode("latin-1").translate(_SIGNS))
            return array("I", [t.id for t in self.model.tokenize(signs)]).tobytes()
        return self._whole(chunk)

    def _whole(self, text: str, added_tokens: bool = False) -> bytes:
        # Else a lower-cased part could become the string of an added token.
        self.tokenizer.encode_special_tokens = not added_tokens
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self.added):
            return self._whole(text, added_tokens=True)
        try:
            raw = text.encode("latin-1")
            latin = len(raw.translate(None, _RARE_BYTES)) == len(raw)
        except UnicodeEncodeError:
            latin = False
        if not latin and _RARE_SPACE(text):
            return self._whole(text)
        if not self.lower:
            return b"".join(map(self.__getitem__, _CHUNKS(text)))
        # Lower-casing all at once is the same as sign by sign if every sign is Latin.
        return b"".join(map(self.__getitem__, _WORDS(text.lower() if latin else text)))


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer definition; it outlives single tasks."""
    return TextEncoder(definition)
