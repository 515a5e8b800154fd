"""Similar texts and embeddings against all pairs, models against plain counts and unseen texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from daycast.llm import cap_filters, language_model, set_join, toxicity
from daycast.llm.components import connected_components


def smallest_reached(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(20, 60)] + [(100, k) for k in range(101, 140)] + [(5, 5), (7, 3), (3, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    links = [(a, b) for a, b in links if a != b]
    want = smallest_reached({n for pair in links for n in pair}, links)
    assert got == want


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_similar_documents_equal_all_pairs(table):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    rows = [None, "", " ", "a", "A", "a b c", "a b c d e", "a b c d e f g h", "a b c d e f g"]
    for size in (8, 12, 30, 45, 90, 200):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = word()
            rows.append(" ".join(copy[: size - rng.randrange(3)]))
    sets = [shingles(t) for t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = smallest_reached(range(len(rows)), links)
    got = {r.doc_id: r for r in set_join.similar_documents(table(rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(got[i].n_shingles == len(s) for i, s in enumerate(sets))
    assert set_join.similar_documents(table(rows).where("false")).count() == 0


def test_similar_sets_always_share_an_entry():
    rng = np.random.default_rng(8)
    none = np.empty(0, np.uint64)
    for n in [*range(1, 80), *range(80, 900, 37)]:
        one = np.unique(rng.integers(0, 2**63, n, np.uint64))
        drop = rng.integers(0, n // 4 + 1)
        other = np.unique(np.r_[one[drop:], rng.integers(0, 2**63, rng.integers(0, (n - drop) // 3 - drop + 1) if (n - drop) // 3 > drop else 0, np.uint64)])
        shared = len(np.intersect1d(one, other))
        if set_join.similar(len(one), len(other), shared):
            assert np.intersect1d(set_join.index_entries(one, none), set_join.index_entries(other, none)).size


def test_near_vectors_are_linked_and_bad_ones_are_not(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * 0.05 * (i % 3)).tolist(), i % 2) for i in range(400)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None] * 16, 1), (404, rows[0][1], None), (405, [float("inf")] * 16, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in cap_filters.near_duplicates(frame).collect()}
    x = np.array([r[1] for r in rows[:400]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([r[2] for r in rows[:400]])
    near = (x @ x.T >= 0.98) & (same[:, None] == same)
    want = near.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(400)])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum() > 0
    assert all(got[i].n_links == 0 and got[i].kept for i in range(400, 406))
    assert cap_filters.near_duplicates(frame.where("false")).count() == 0


def test_language_scores(spark, table, texts):
    rows = [None, "", "A a", *texts]
    got = {r.doc_id: r for r in language_model.language_report(table(rows)).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in rows]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(rows))]
    count = Counter(w for t, h in zip(tokens, held, strict=True) if not h for w in t)
    size = sum(count.values()) + len(count) + 1
    for i, t in enumerate(tokens):
        assert math.isclose(got[i].base_score, sum(math.log10((count[w] + 1) / size) for w in t), rel_tol=1e-9)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known) == (held[i], len(t), sum(count[w] > 0 for w in t))
    unseen = [got[i] for i, h in enumerate(held) if h]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_probabilities_after_any_word_sum_to_one(spark, table):
    rows = ["a b a b c", "a b d", "b a", "c c a b"]
    model = language_model.train(table(rows))
    words = ["", "a", "b", "c", "d", "unknown"]
    # Two-word texts hold every pair; what a text of one word has less is the pair's own part.
    pairs = [f"{x} {y}".strip() for x in words[1:5] for y in words]
    scores = {r.doc_id: r.score for r in language_model.score(table(pairs + words[1:]), model).collect()}
    end = {w: scores[len(pairs) + k] for k, w in enumerate(words[1:])}
    after_start = {w: end[w] - scores[pairs.index(w)] for w in words[1:5]}
    assert all(abs(v) < 1e-12 for v in after_start.values())
    counts = Counter(w for t in rows for w in [*t.split(), None])
    weight, numbers = 10**model.backoff, dict(zip(model.common.words.tolist(), model.common.numbers.tolist(), strict=True))
    total = sum(counts.values()) + len(counts) + 1
    own = (np.sort(model.common.counts) + 1).sum() / total + 1 / total
    assert math.isclose(own, 1) and (weight > 0).all()
    for number in numbers.values():
        after = (model.pairs >> 32) == number
        second = model.common.counts[model.pairs[after] & 0xFFFFFFFF].astype(float)
        plain = (second + 1) / total
        assert math.isclose((10 ** model.gains[after] * plain).sum() + weight[number] * (1 - plain.sum()), 1, rel_tol=1e-9)


def test_pairs_of_rare_words_count(table, monkeypatch):
    rng = random.Random(6)
    filler = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = [" ".join(rng.choices(filler, k=500)) for _ in range(100)] + ["blue heron", "blue heron", "grey heron"]
    tests = ["blue heron", "heron blue", "grey heron grey", "unknown heron", rows[0], ""]
    tokens = [[None, *t.split(), None] for t in rows]
    count, pairs = Counter(w for t in tokens for w in t[1:]), Counter(p for t in tokens for p in zip(t, t[1:]))
    size = sum(count.values()) + len(count) + 1
    keep = language_model.discounts(Counter(pairs.values()))
    share = {p: n * (keep[n] if n < len(keep) else 1) / (count[p[0]] + 1) for p, n in pairs.items()}
    used, own = Counter(), Counter()
    for (a, b), s in share.items():
        used[a] += s
        own[a] += (count[b] + 1) / size
    chance = lambda a, b: share.get((a, b)) or (count[b] + 1) / size * (1 - used[a]) / (1 - own[a])
    want = [sum(math.log10(chance(*p)) for p in zip([None, *t.split()], [*t.split(), None])) for t in tests]
    # Whether words and pairs are looked up in the task or in the table, and in how many parts, makes no difference.
    for common, part in ((language_model.COMMON_SHARE, 10**6), (1e-4, 10**4), (1e-2, 5000), (1e-2, 10**6)):
        monkeypatch.setattr(language_model, "COMMON_SHARE", common)
        monkeypatch.setattr(language_model, "PART_TOKENS", part)
        got = {r.doc_id: r.score for r in language_model.score(table(tests), language_model.train(table(rows))).collect()}
        assert np.allclose([got[i] for i in range(len(tests))], want, rtol=1e-9)


def test_blocks_of_columns_round_trip():
    rng = np.random.default_rng(3)
    columns = rng.integers(0, 2**64, (3, 500), np.uint64)
    part = rng.integers(0, 7, 500)
    rows = language_model.deal(part, *columns)
    for row in rows.itertuples():
        got, want = language_model.unpack([row.data], 3), columns[:, part == row.part]
        assert sorted(got.T.tolist()) == sorted(want.T.tolist())
    assert len(language_model.deal(part[:0], *columns[:, :0])) == 0 and language_model.unpack([], 3).shape == (3, 0)


def test_scores_of_missing_ids_and_empty_tables(spark, table):
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "b a"), (2, None)], "doc_id long, text string")
    got = language_model.score(rows, language_model.train(rows)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens) for r in got) == [(False, 1, 3), (False, 1, 3), (False, 2, 1), (True, 0, 3)]
    assert language_model.language_report(table([])).count() == 0
    assert all(r.n_known == 0 for r in language_model.score(rows, language_model.train(rows.limit(0))).collect())


def test_network_tells_unseen_texts_apart():
    # The insults and the talk around them are made up for the test.
    rng = random.Random(4)
    talk = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(500)]

    def make(bad):
        words = [*rng.choices(talk, k=rng.randint(20, 150)), *(["vilefool", "grubhead"] if bad else [])]
        return " ".join(rng.sample(words, len(words)))

    labels = np.array([i % 2 for i in range(300)])
    weights = toxicity.train([make(x) for x in labels], labels)
    new = [make(i % 2) for i in range(100)]
    scores = toxicity.text_scores(weights, [*new, None, ""])
    bad = np.arange(100) % 2 == 1
    assert ((scores[:100] > 0) == bad).mean() > 0.9 and (scores[100:] < 0).all()


@pytest.mark.parametrize("total", [10_000, 1_000_000, 100_000_000])
def test_close_vectors_share_caps_at_every_size(total):
    width, rng = 64, np.random.default_rng(7)
    books = [cap_filters.codebook(cap_filters.code_vectors(total), width // 2, seed) for seed in (11, 12)]
    x, away = rng.normal(size=(2, 400, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    away -= (away * x).sum(axis=1, keepdims=True) * x
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    y = 0.981 * x + np.sqrt(1 - 0.981**2) * away
    both = [cap_filters.caps(v, *books) for v in (x, y)]
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(*both, strict=True)]) >= 0.95


def test_caps_are_the_closest_directions():
    rng = np.random.default_rng(8)
    first, second, x = cap_filters.codebook(20, 3, 1), cap_filters.codebook(20, 3, 2), rng.normal(size=(30, 6))
    sums = (x[:, :3] @ first.T)[:, :, None] + (x[:, 3:] @ second.T)[:, None, :]
    want = np.sort(np.argsort(-sums.reshape(30, -1), axis=1)[:, : cap_filters.CAPS], axis=1)
    assert (cap_filters.caps(x, first, second) == want).all()


def test_network_reads_texts_without_spaces():
    # The characters are drawn at random and the insult is made up for the test.
    rng = random.Random(5)
    signs = [chr(0x4E00 + 7 * i) for i in range(150)]
    insult = "".join(chr(0x8000 + 11 * i) for i in range(12))

    def make(bad):
        talk = "".join(rng.choices(signs, k=rng.randint(60, 150)))
        at = rng.randint(20, len(talk))
        return talk[:at] + (insult if bad else "") + talk[at:]

    labels = np.array([i % 2 for i in range(300)])
    weights = toxicity.train([make(x) for x in labels], labels)
    scores = toxicity.text_scores(weights, [make(i % 2) for i in range(100)])
    assert ((scores > 0) == (np.arange(100) % 2 == 1)).mean() > 0.9


def test_long_words_are_cut_and_short_ones_are_not():
    w = toxicity.cut_words(["a " + "xy" * 50 + " b", None, "c", "z" * 40])
    assert [w.data[a:b].decode() for a, b in zip(w.starts, w.ends, strict=True)] == ["a", "xy" * 20, "xy" * 20, "xy" * 10, "b", "c", "z" * 40]
    assert w.first.tolist() == [0, 5, 5, 6, 7]


def test_different_texts_with_one_id_are_kept(spark, table):
    rows = ["a b c d e f", "u v w x y z", "u v w x y z", None, None, "k l m n o p"]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(rows, [1, 1, 1, 1, 1, 2]), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, ""), (1, rows[0]), (1, rows[1]), (2, rows[5])]


def test_pipeline_on_odd_rows(spark, data_root):
    kept = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    columns = kept.columns
    kept = kept.withColumn("score", kept.doc_id)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, f"{data_root}/odd").checkpoint()
        assert kept.columns == [*columns, "score"] and 0 < kept.count() <= before
        assert kept.where("score != doc_id").count() == 0


def test_texts_travel_compressed_and_equal_ones_stay_equal():
    text = "long documents repeat many of their words 😀 " * 50
    rows = pd.DataFrame({"doc_id": [1, 1, 2], "text": [text, text, text + "x"]})
    (packed,) = set_join._packed(iter([rows]))
    assert packed["text"].nunique() == 2 and packed["text"].str.len().max() < len(text) / 5
    groups = set_join._compare(packed.iloc[1:].assign(hub=1, block=0, low=0, high=0))
    assert groups.to_dict("records") == [{"a": 2, "b": 1}]


def test_texts_to_compare_need_one_python_worker_a_task(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, None), (3, ""), (4, "d e f"), (None, "g h i"), (1, "a b c")], "doc_id long, text string")
    ids = spark.range(1, 4).withColumnRenamed("id", "doc_id")
    held = set_join._held(documents, ids)
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1 and "EvalPython" not in plan
    assert [(r.doc_id, zlib.decompress(r.text)) for r in held.collect()] == [(1, b"a b c")] * 2
    assert set_join._held(documents, ids.where("doc_id > 9")).count() == 0


def test_labelled_texts_are_drawn_without_rows_made_in_the_driver(spark, table, monkeypatch):
    documents = table([f"text {i}" if i % 7 else None for i in range(60)])
    labels = spark.createDataFrame([(i, i % 3 if i % 3 < 2 else None) for i in range(50)], "doc_id long, toxic int")
    order = [r.id for r in spark.range(60).orderBy(toxicity.F.xxhash64("id"), "id").collect()]
    want = {(f"text {i}", label) for label in (0, 1) for i in [i for i in order if i % 7 and i < 50 and i % 3 == label][:5]}

    def refuse(*args, **kwargs):
        raise AssertionError("Spark would start more Python workers for these rows")

    monkeypatch.setattr(type(spark), "createDataFrame", refuse)
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: {"drawn": list(zip(texts, labels.tolist(), strict=True))})
    drawn = toxicity.learn(documents, labels, sample=5)["drawn"]
    assert len(drawn) == 10 and set(drawn) == want
