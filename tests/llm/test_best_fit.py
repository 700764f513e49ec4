"""Best-fit packing: reduced instances against exhaustive search, pieces against the tokenizer."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.best_fit import best_fit, fix_dominant, pack_best_fit
from cartwheel.llm.byte_tokens import ByteEncoder
from cartwheel.llm.tokens import tokenizer_file

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


def fewest(pieces: list[int], rooms: tuple[int, ...], size: int) -> int:
    """The fewest bins for ``pieces``, the longest first, when ``rooms`` are left in open bins."""
    if not pieces:
        return len(rooms)
    first, rest = pieces[0], pieces[1:]
    options = [fewest(rest, (*rooms, size - first), size)]
    for room in {r for r in rooms if r >= first}:
        others = list(rooms)
        others.remove(room)
        options.append(fewest(rest, (*others, room - first), size))
    return min(options)


def test_fixed_bins_leave_an_optimal_packing():
    rng = random.Random(1)
    for _ in range(400):
        size = rng.choice([10, 20, 37])
        pieces = sorted((rng.randint(rng.choice([1, 3, size // 5 + 1]), size) for _ in range(rng.randint(1, 7))), reverse=True)
        counts = np.bincount(pieces, minlength=size + 1)
        fixed = fix_dominant(counts, size)
        rest = np.repeat(np.arange(size + 1), counts)[::-1].tolist()
        assert sum(b.number for b in fixed) + fewest(rest, (), size) == fewest(pieces, (), size)
        packed = Counter()
        for contents, number in fixed + best_fit(counts, size):
            assert sum(length * times for length, times in contents) <= size
            packed.update({length: times * number for length, times in contents})
        assert packed == Counter(pieces)


def test_encoder_equals_whole_texts():
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\t", "a", "It's", "É", "\xa0", " ", "\x1c", "\x85", "12", "a1", "...", "<|endoftext|>",
             "<|", "\r\n", "漢字", "\u0301", "😀", "' s", "_", "\u180e", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    want = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    for encoder in (ByteEncoder(TOKENIZER), ByteEncoder(TOKENIZER, max_parts=50)):
        assert list(map(encoder.encode, texts)) == [np.array(w.ids, "<u4").tobytes() for w in want]


def test_every_token_lies_in_one_place(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["one", "Two,", "three\n", "é"], k=rng.choice([3, 200, 900, 5000]))) for _ in range(120)]
    rows = [*enumerate(texts), (120, None), (121, ""), (5, texts[5]), (None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("task", "number", "length")})
    got = pack_best_fit(docs.repartition(5), TOKENIZER).collect()
    want = Counter()
    for (doc_id, _), code in zip(rows, Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for _, t in rows], add_special_tokens=False)):
        ids, start = np.array([*code.ids, 2], "<u4"), 0
        for piece, stop in enumerate(range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)):
            want[doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())] += 1
            start = stop
    assert Counter(tuple(r)[:5] for r in got) == want
    ends: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert sum(sorted(ends.values())[:2]) > 1024  # no two sequences would fit into one
    assert pack_best_fit(docs.limit(0), TOKENIZER).count() == 0
