"""Corpus operators on small made-up rows, against plain Python."""

from __future__ import annotations

import contextlib
import hashlib
import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartwheel.llm import (archive, language_model, mixing, near_duplicates, neighbours, packing, quality, substrings,
                           token_files, toxicity)
from cartwheel.llm.tokens import WordEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label int"


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts: list, ids: list | None = None, sources: list | None = None):
    """Documents with an extra column, ``label``, whose name operators also use."""
    ids = list(range(len(texts))) if ids is None else ids
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame(
        [(i, t, None, s, len(t or ""), 1) for i, t, s in zip(ids, texts, sources)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and long texts, and a repeated and a null id."""
    base = prose(80, 1)
    return frame(spark, [None, "", " \n\t", "one", base, base, base + " tail", prose(30_000, 2), base],
                 [0, 1, 2, 3, 4, 5, 6, 7, None])


@pytest.fixture(scope="module")
def none(spark):
    return frame(spark, ["x"]).limit(0)


def test_quality_measures(odd, none):
    rows = {r.doc_id: r for r in quality.score_quality(odd).collect()}
    assert [rows[i].n_words for i in (0, 1, 2, 3, 4)] == [0, 0, 0, 1, 80]
    assert rows[0].base_failed and not rows[0].kept and rows[7].n_words == 30_000
    assert quality.score_quality(none).count() == 0


def test_quality_repeats_symbols_and_lines(spark):
    text = "a b c x a b c #\n\nsame line\nsame line\n"
    row = quality.score_quality(frame(spark, [text])).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (12, 1, 1, 6)


def test_removed_passages(spark, odd, none):
    shared = prose(60, 5)
    texts = [prose(20, 6) + " " + shared, shared + " " + prose(9, 7), " ".join(shared.split()[:49])]
    got = {r.doc_id: r for r in substrings.repeat_report(frame(spark, texts)).collect()}
    assert [got[i].n_removed for i in range(3)] == [0, 60, 0]
    assert got[1].kept_sha256 == hashlib.sha256(prose(9, 7).encode()).hexdigest()
    again = {r.doc_id: r.n_removed for r in substrings.repeat_report(odd).collect()}
    assert again == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 80, 6: 80, 7: 0, None: 80}
    assert substrings.repeat_report(none).count() == 0


def test_factors_name_the_earlier_document_and_the_place_they_copy(spark):
    first, second = prose(120, 30), prose(90, 31)
    copied = " ".join([prose(7, 32), *first.split()[10:110], *second.split()[:70], prose(5, 33)])
    found = substrings.duplicate_factors(frame(spark, [first, second, copied])).collect()
    assert [(r.doc, [tuple(f) for f in r.factors]) for r in found] == [(2, [(7, 107, 0, 10), (107, 177, 1, 0)])]


def test_removed_words_equal_a_search_of_every_window(spark):
    rng = random.Random(3)
    passages = [prose(rng.randint(40, 130), 40 + i) for i in range(12)]
    texts = [" ".join(rng.choice(passages) if rng.random() < 0.6 else prose(rng.randint(1, 60), 100 * i + j) for j in range(6))
             for i in range(60)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        tokens = text.split()
        windows = [tuple(tokens[a:a + 50]) for a in range(len(tokens) - 49)]
        gone = {a + k for a, w in enumerate(windows) if w in seen for k in range(50)}
        kept = " ".join(w for a, w in enumerate(tokens) if a not in gone)
        want[i] = len(gone), hashlib.sha256(kept.encode()).hexdigest()
        seen.update(windows)
    got = substrings.repeat_report(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got} == want


def test_near_duplicates(spark, odd, none):
    base = prose(200, 8).split()
    near = base[:100] + ["changed"] + base[101:]
    far = base[:60] + prose(140, 9).split()
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(
        frame(spark, [" ".join(base), " ".join(near), " ".join(far), " ".join(base).upper()])).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 0}
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(odd).collect()}
    assert groups == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7, None: 4}
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(odd).collect()) == [0, 1, 2, 3, 4, 7]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    # Made up: document 5 has a copy of document 1 and a text of its own.
    copied, own = prose(80, 20), prose(80, 21)
    docs = frame(spark, [copied, copied, own, own, None, None], [1, 5, 5, 5, 6, 6])
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(1, copied), (5, own), (6, ""), (6, "")])


def test_columns_of_any_name_stay(odd, spark):
    # Made-up columns with names that operators might use for their own work.
    names = ["key", "row", "doc", "words", "n", "spans", "component", "times", "_key", "_times", "_copies", "_copy", "rank"]
    docs = odd.withColumns({name: F.lit(name) for name in names})
    for operator in (near_duplicates.drop_near_duplicates, substrings.remove_repeats, mixing.mix):
        result = operator(docs)
        assert result.columns == docs.columns
        assert {tuple(r) for r in result.select(*names).collect()} == {tuple(names)}


def test_mix_never_takes_a_document_more_often_than_allowed(spark):
    texts, sources = ["", "one two", prose(500, 1)], ["small", "small", "large"]
    rows = mixing.mix_report(frame(spark, texts, None, sources)).collect()
    assert max(r.copies for r in rows) == 2


def test_pipeline_drops_copies_from_80_percent(spark):
    base = prose(200, 10).split()
    changed = lambda n: " ".join(f"changed{i}" if i % 30 == 10 and i < 30 * n else w for i, w in enumerate(base))
    # Each changed word replaces 5 of 196 shingles: 4 leave 176 of 216 in common (0.81), 5 leave 171 of 221 (0.77).
    docs = frame(spark, [" ".join(base), changed(4), prose(200, 11)])
    assert sorted(r.doc_id for r in corpus_pipeline.remove_near_copies(spark, docs, "").collect()) == [0, 2]
    assert near_duplicates.drop_near_duplicates(docs).count() == 3
    assert corpus_pipeline.remove_near_copies(spark, frame(spark, [" ".join(base), changed(5)]), "").count() == 2


def test_word_encoder_equals_whole_texts():
    texts = ["", "It's ÉTÉ, don't## a12 <|endoftext|>b x", "  \n", "H̱a İx   ß!!", prose(300, 3)]
    ids, counts = WordEncoder(default_tokenizer()).encode(pa.array(texts, pa.large_string()))
    want = [c.ids + [1] for c in Tokenizer.from_file(default_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == sum(want, []) and counts.tolist() == [len(w) for w in want]


def test_token_files_round_trip(odd, none, scratch):
    frames = token_files.write_token_files(odd, default_tokenizer(), f"file://{scratch}/a", frame_bytes=1000)
    rows = sorted(token_files.read_documents(frames).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 4, 5, 6, 7]
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert {r.doc_id for r in token_files.read_documents(frames, (3, 5)).collect()} == {3, 4, 5}
    assert token_files.read_documents(token_files.write_token_files(
        none, default_tokenizer(), f"file://{scratch}/b")).count() == 0


def test_packing_keeps_limits_and_every_id(odd, none):
    limits = packing.Limits(tokens=256, segments=3, loss_tokens=200)
    rows = packing.pack_documents(odd.withColumn("lead", F.lit("some words first")), default_tokenizer(), limits,
                                  prompt="lead").toPandas()
    by_doc = rows.sort_values("start").groupby("doc_id", dropna=False)
    assert (by_doc["length"].sum() == by_doc["doc_tokens"].first()).all()
    sums = rows.groupby("sequence_id").agg(n=("length", "sum"), loss=("loss_tokens", "sum"), k=("length", "size"))
    assert sums.n.max() <= 256 and sums.loss.max() <= 200 and sums.k.max() <= 3
    assert packing.pack_documents(none, default_tokenizer()).count() == 0


def test_mix_meets_targets(spark, none):
    texts, sources = [prose(5 + i % 40, i) for i in range(600)], [("a", "b", None)[i % 7 % 3] for i in range(600)]
    rows = mixing.mix_report(frame(spark, texts + [None], None, sources + ["a"])).toPandas()
    assert rows.copies.max() <= 2 and rows.groupby("source_size").target.first().sum() == pytest.approx(1.5 * rows["size"].sum())
    found = rows.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(found.taken - found.target) <= 45).all()
    assert mixing.mix_report(none).count() == 0


def test_mix_prefers_long_documents(spark):
    # Weights 3 and 1 over as many words as there are: the second source gives half of its words.
    texts = [prose((10, 90)[i // 2 % 2], i) for i in range(800)]
    rows = mixing.mix_report(frame(spark, texts, None, ["a", "b"] * 400), total_share=1.0).toPandas()
    share = rows[rows.target < rows.source_size].groupby("size").copies.mean()
    assert 0 < share[10] < 0.5 * share[90] < 0.5


def test_archive_round_trip(spark, scratch):
    page = "<p>" + "x" * 200
    pages = spark.createDataFrame([(3, "u", page), (1, None, page), (2, "v\nw", "é"), (4, "u", "é"), (5, "u", None)],
                                  "page_id long, url string, html string")
    archive.write_archive(pages, f"{scratch}/w")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archive.read_index(spark, f"{scratch}/w").collect()}
    assert got == {3: ("revisit", 1, 203), 1: ("response", None, 203), 2: ("response", None, 2),
                   4: ("response", None, 2), 5: ("response", None, 0)}
    records = {r.page_id: bytes(r.record) for r in archive.restore(spark, f"{scratch}/w").collect()}
    assert records[1].endswith(b"\r\n\r\n" + page.encode() + b"\r\n\r\n") and b"Refers-To: <urn:page:1>" in records[3]
    assert all(r.count(b"\r\nWARC-Date: 20") == 1 for r in records.values())
    assert {r.page_id: bytes(r.payload).decode() for r in archive.restore(spark, f"{scratch}/w").collect()} == {
        r.page_id: r.html or "" for r in pages.collect()}
    archive.write_archive(pages.limit(0), f"{scratch}/none")
    assert archive.read_index(spark, f"{scratch}/none").count() == 0


def test_toxicity_generalises_to_misspellings(spark, odd):
    # Made-up insults: training sees one spelling, scoring another.
    texts = [prose(30, i) + (" zzgrumpf" * 3 if i % 3 == 0 else "") for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    model = toxicity.fit(frame(spark, texts), labels)
    bad, good = toxicity.score_texts(model, pa.array([prose(30, 900) + " zzgrumpff" * 3, prose(30, 901)], pa.large_string()))
    assert bad > 0.5 > good
    assert toxicity.add_scores(odd, model).where("score between 0 and 1").count() == 9


def test_language_model(odd, none):
    scores = language_model.language_scores(odd, F.col("doc_id") == 6, rounds=2, states=3).toPandas().set_index("doc_id")
    assert scores.loc[1, "n_tokens"] == 1 and scores.loc[6, "n_known"] == 81 and bool(scores.loc[6, "held_out"])
    assert language_model.language_scores(none, F.lit(False), rounds=1).count() == 0


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    unit = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = language_model.States(unit(rng.random(2), 0), unit(rng.random((2, 2)), 1), unit(rng.random((3, 2)), 0))
    seen, total = [0, 2, 1], 0.0
    for path in np.ndindex(2, 2, 2):
        p = model.start[path[0]] * model.emit[seen[0], path[0]]
        for t in (1, 2):
            p *= model.move[path[t - 1], path[t]] * model.emit[seen[t], path[t]]
        total += p
    got = language_model.log_likelihood(np.array([*seen, 1]), np.array([0, 3, 4]), model)
    assert got[0] == pytest.approx(np.log10(total))


def test_neighbours_are_exact_when_all_cells_are_visited(spark):
    rng = np.random.default_rng(4)
    points = [rng.normal(size=6).astype("f4").tolist() for _ in range(60)]
    rows = [(i, p) for i, p in enumerate(points + [points[0]] * 3)] + [(90, None), (91, [0.0] * 6), (92, [float("nan")] * 6)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0,
                             top=5, share=1.0).toPandas()
    x = np.array([p for _, p in rows[:63]], float)
    for q, found in got.groupby("query_id"):
        gaps = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(63), gaps)) if i != q][:5]
        assert found.sort_values("rank").vec_id.tolist() == want


def test_one_short_vector_leaves_the_others_in_place(spark):
    rows = [(0, [1.0]), *((i, [float(i), 1.0]) for i in range(1, 30))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 10 == 0, top=2).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(10, 9), (10, 11), (20, 19), (20, 21)]
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_queries_meet_entries_without_a_broadcast(spark):
    rows = [(i, [float(i % 7), float(i)]) for i in range(1, 50)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, top=2)
    assert len(found.collect()) == 8
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()  # as it ran, after Spark has measured sizes
    assert "SortMergeJoin [part" in plan.getvalue() and "HashJoin [part" not in plan.getvalue()


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd, scratch):
    spark.createDataFrame([(3, 0), (4, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == odd.columns
    assert docs.count() > 0
