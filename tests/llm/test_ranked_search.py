"""Ranked search against scores of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cartwheel.llm.ranked_search import ranked_documents, share_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, all_terms = sum(bool(h) for _, h in held), sum(h.total() for _, h in held)
    found = set()
    for item_id, text in set(items):
        scores = []
        for doc_id, own in held:
            m = 75 + 25 * own.total() * n_docs // all_terms
            score = 0
            for term, repeats in terms(text).items():
                df = sum(term in h for _, h in held)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += repeats * weight * (10**9 * own[term] // (1000 * own[term] + 12 * m))
            scores += [(-score, doc_id is None, doc_id)] if score else []
        found |= {(item_id, rank, s[2], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)}
    return found


def test_ranks_equal_scores_of_all_documents(spark):
    rng = random.Random(3)
    words = ["Ärger", "été", "A", "b2", "the", "THE", "x_y", "don't", "\x00z", "漢字", "q", "r", "s"]
    text = lambda n: rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=n))
    docs = [(i, text(rng.randint(1, 30))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .,"), (303, "the " * 5000), (None, "the b2"), (7, docs[7][1]), (304, docs[8][1])]
    items = [(i, text(rng.randint(1, 12))) for i in range(25)] + [(25, None), (26, "!"), (27, "unheard"), (3, "the the b2")]
    items += items[:2]  # repeated rows count once
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("n", "item", "terms")})
    wanted = spark.createDataFrame(items, "item_id long, text string")
    for size in (500, 10):  # all items at once, then in several passes
        got = [tuple(r) for r in ranked_documents(documents, wanted, top=5, block_items=size).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(docs, [i for i in items if i[1] is not None], 5)
    assert ranked_documents(documents.limit(0), wanted).count() == 0
    assert ranked_documents(documents, wanted.limit(0)).count() == 0


def test_shared_sets_hold_what_items_share():
    items = [Counter("abcdx"), Counter("abcdy"), Counter("abz"), Counter("aab"), Counter()]
    plan = share_terms(items)
    nodes = [Counter({term: n}) for term, n in plan.terms]
    for a, b in plan.sets:
        nodes.append(nodes[a] + nodes[b])
    assert [sum((nodes[i] for i in own), Counter()) for own in plan.items] == items
    # a, b, c and d are summed once for the first two items, and a and b once for the third too.
    assert [len(own) for own in plan.items] == [2, 2, 2, 2, 0] and len(plan.sets) == 3
