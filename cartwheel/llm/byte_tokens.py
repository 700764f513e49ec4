"""Token ids of whole texts by a byte-level tokenizer.

Such a tokenizer first splits a text where white space begins, then encodes
each part alone. ``ByteEncoder`` remembers the ids of parts, which recur, and
gives the ids that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

from tokenizers import Tokenizer

# Unicode white space. One space belongs to the word after it; of a longer run, all but the last character stay together.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
# Letters are encoded apart from digits and from ASCII symbols after them, but for the apostrophe of a contraction.
_AFTER_LETTERS = rf"{_SPACE}0-9!-&(-/:-@\[-`{{-~"
_PARTS = re.compile(rf" ?[{_LETTERS}]++(?![^{_AFTER_LETTERS}])| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")


_IS_WORD = re.compile(f" ?[{_LETTERS}]+").fullmatch
# The model writes every byte as a character: visible ones of Latin-1 as they are, the others as 256, 257 and so on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = dict(zip((b for b in range(256) if b not in _VISIBLE), range(256, 512)))


class _Parts(dict):
    """Ids of text parts, encoded when they are first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, part: str) -> bytes:
        if _IS_WORD(part):  # needs no further splitting
            ids = [t.id for t in self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(_BYTE_CHARS))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        code = self[part] = array("I", ids).tobytes()
        return code


class ByteEncoder:
    """Encodes texts without special tokens; remembers about ``max_parts`` parts between calls."""

    def __init__(self, path: str, max_parts: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_parts = max_parts
        self.known = _Parts(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as unsigned 32-bit integers; a null text has none."""
        if not text:
            return b""
        # A text may spell out an added token, which the tokenizer finds before it splits.
        if any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.known) > self.max_parts:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, _PARTS.findall(text)))


@cache
def byte_encoder(path: str) -> ByteEncoder:
    """This process's encoder for a tokenizer file, which keeps its parts between tasks."""
    return ByteEncoder(path)
