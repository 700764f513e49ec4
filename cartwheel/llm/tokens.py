"""Token ids of whole texts.

``WordEncoder`` runs the tokenizer over the distinct words of a batch and
assembles the texts' ids from them, which gives the same ids as encoding each
text and costs a fraction of the time. It is for tokenizers that ignore case
and white space and encode letters apart from symbols.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cartwheel.llm.arrow import gather, row_blocks

END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

# Letters that are one character in either case, then ASCII symbols other than the apostrophe, which can
# start a contraction.
LETTERS = r"[A-Za-zÀ-ÖØ-öø-ÿ]+"
LETTERS_THEN_SYMBOLS = rf"^(?P<letters>{LETTERS})(?P<symbols>[!-&(-/:-@\[-`{{-~]*)$"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    return tokenizer_file(TOKENIZER_FILE)


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One string array with 64-bit offsets and nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


class WordEncoder:
    """Encodes texts without special tokens and appends ``END_ID`` to each.

    Words are split into lower-case letters and the symbols after them, for the
    whole batch at once, so Python meets each distinct run of letters once. At
    most ``max_words`` of them are remembered between batches.
    """

    def __init__(self, path: str, max_words: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_letters = {c: as_bytes(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.heads: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def _model_ids(self, part: str) -> bytes:
        """Ids of letters alone or symbols alone, which the model encodes without any preparation."""
        return array("I", [t.id for t in self.tokenizer.model.tokenize(part)]).tobytes() if part else b""

    def _learn_heads(self, words: list[str]) -> None:
        """Ids of lower-case letters, or of whole words of any other form."""
        model_ids, byte_letters, letters = self._model_ids, self.byte_letters, re.compile(LETTERS).fullmatch
        others = []
        for word in words:
            if word.isascii() and word.isalpha():
                self.heads[word] = model_ids(word)
            elif letters(word):
                self.heads[word] = model_ids(word.translate(byte_letters))
            else:
                others.append(word)
        for i in range(0, len(others), 10_000):
            part = others[i:i + 10_000]
            for word, code in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.heads[word] = array("I", code.ids).tobytes()

    def _learn_tails(self, parts: list[str]) -> None:
        self.tails.update((part, self._model_ids(part)) for part in parts)

    def _look_up(self, parts: pa.Array, known: dict[str, bytes], learn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each part's ids start in the returned ids, and how many they are."""
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        codes = list(map(known.get, distinct))
        new = [i for i, code in enumerate(codes) if code is None]
        if len(known) + len(new) > self.max_words:
            known.clear()
        learn([distinct[i] for i in new])
        for i in new:
            codes[i] = known[distinct[i]]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        at = coded.indices.to_numpy()
        return (np.cumsum(sizes) - sizes)[at], sizes[at], np.frombuffer(b"".join(codes), "<u4")

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one after the other, and each word's number of ids."""
        split = pc.extract_regex(words, LETTERS_THEN_SYMBOLS)
        heads = pc.coalesce(pc.utf8_lower(pc.struct_field(split, 0)), words)
        head_at, head_size, head_ids = self._look_up(heads, self.heads, self._learn_heads)
        tails = pc.fill_null(pc.struct_field(split, 1), "")
        tail_at, tail_size, tail_ids = self._look_up(tails, self.tails, self._learn_tails)
        starts = np.stack([head_at, tail_at + len(head_ids)], axis=1).ravel()
        sizes = np.stack([head_size, tail_size], axis=1).ravel()
        return np.concatenate([head_ids, tail_ids])[gather(starts, sizes)], head_size + tail_size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch as 32-bit integers, and each text's number of ids."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        pool, sizes = self._encode_words(coded.dictionary)
        at = coded.indices.to_numpy()
        lengths = sizes[at]
        ids = pool[gather((np.cumsum(sizes) - sizes)[at], lengths)]

        # Each text ends where its last word's ids end; the end id goes there.
        upto = np.concatenate([[0], np.cumsum(lengths)])
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        ends = upto[bounds[1:]]
        with_end = np.insert(ids, ends, END_ID).astype("<u4", copy=False)
        return with_end, ends - upto[bounds[:-1]] + 1


@cache
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file, which keeps its words between tasks."""
    return WordEncoder(path)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20):
    """Parts of ``batch`` whose texts hold about ``max_bytes``, at least a row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    for a, b in row_blocks(sizes, max_bytes):
        yield batch.slice(a, b - a)
