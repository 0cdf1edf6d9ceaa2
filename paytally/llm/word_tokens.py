"""Token ids of whole texts by a tokenizer whose tokens never span white space.

Such a tokenizer gives each white-space-delimited word the same ids wherever
it stands, so a text's ids are the ids of its words, joined.  Each worker
keeps the ids of the words it has met and works out only the new ones.
"""

from __future__ import annotations

import functools
import json
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

# Separators to str.split() that are not white space to a tokenizer.
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"
# Below this letter no combining marks exist, so Unicode normal forms change nothing.
AFTER_LATIN = "ɐ"
# Words remembered by a worker before it starts afresh, about 200 bytes each.
MEMORY = 700_000


def byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte.

    Printable Latin-1 bytes stand for themselves, all others in order for the
    letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit bytes.

    The tokenizer file must lower-case, drop white space and split words by a
    pattern into byte-level pieces.  For Latin words those steps are done here:
    the tokenizer's own also track where each letter came from, which takes
    several times as long.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        split, by_byte = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or (split["behavior"], split["invert"], by_byte["use_regex"]) != ("Removed", True, False):
            raise ValueError(f"{path} is not a lower-casing word tokenizer")
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.letters = byte_letters()
        self.whole = [*CONTROL_SEPARATORS, *(token["content"] for token in spec["added_tokens"])]

    def __missing__(self, word: str) -> bytes:
        if not word.isascii() and max(word) >= AFTER_LATIN:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif (pieces := self.split(word.lower())) == [word]:
            piece = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
        else:
            ids = b"".join([self[piece] for piece in pieces])
        if len(self) >= MEMORY:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, 4 bytes each."""
        if any(mark in text for mark in self.whole):  # marks that a split at white space would treat differently
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))


@functools.cache
def word_ids(path: str) -> WordIds:
    """The encoder for a tokenizer file, one per worker process."""
    return WordIds(path)
