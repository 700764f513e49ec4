"""The Merkle manifest against a plain tree of hex digests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings before and after it on every level."""
    row, at, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(row) > 1:
        for i, path in enumerate(paths):
            start = at[i] // 8 * 8
            path.append(("".join(row[start:at[i]]), "".join(row[at[i] + 1:start + 8])))
            at[i] //= 8
        row = [digest("".join(row[i:i + 8])) for i in range(0, len(row), 8)]
    return row[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    by_lang: dict = {}
    for doc_id, source, lang, n_chars, text, received in rows:
        leaf, copy = (digest("".join(map(field, (doc_id, source, lang, n_chars, t)))) for t in (text, received))
        by_lang.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf, copy, doc_id))
    names = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [(sorted(by_lang[n]), *tree([leaf for _, _, leaf, *_ in sorted(by_lang[n])])) for n in names]
    root, upper = tree([subroot for _, subroot, _ in trees])
    out = []
    for (leaves, subroot, paths), above in zip(trees, upper):
        for (_, _, leaf, folded, doc_id), path in zip(leaves, paths):
            for before, after in path + above:
                folded = digest(before + folded + after)
            proof = digest("".join(b + a for b, a in path + above))
            out.append((doc_id, leaf, subroot, root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_an_address_of_its_own(levels):
    found = np.concatenate([manifest.place(d, np.arange(8**d), levels) for d in range(levels)])
    assert sorted(found.tolist()) == list(range(manifest.tree_size(levels)))


def test_subtrees_of_half_the_height_lie_together():
    # The upper two levels take 9 places; the children of node 3 on the next level follow their parent.
    assert manifest.place(2, np.array([3]), 4) == 9 + 3 * 9
    assert manifest.place(3, np.arange(24, 32), 4).tolist() == list(range(37, 45))


def test_manifest_finds_changed_documents(spark):
    # Made up: a language of over 512 documents, so that its blocks have a tier above them; small ones, and none.
    rows = [(i, "web", "en", i, f"Text {i}", f"text {i}" if i % 5 == 0 else f"Text {i}") for i in range(1100)]
    rows += [(2000, None, "pt", None, None, None), (2001, "a", None, 1, "é", "é"), (2001, "a", None, 1, "é", "é"),
             (None, "a", None, 2, "", None), *((3000 + i, "b", f"x{i}", 0, "", "") for i in range(9))]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("tree", "digest", "pos", "block", "one")})
    got = [tuple(r) for r in manifest.verified_copy(docs, "received").collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_no_documents(spark):
    assert manifest.verified_copy(spark.createDataFrame([], SCHEMA), "received").count() == 0
