"""Shards and packed sequences: nothing is lost, and the promised laws hold."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daycast.llm import packing, sharding


def test_shards_match_the_mixture(spark, table, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 50)
    n = 1000
    rows = [("one" if i % 3 else None if i % 2 else f"s{i % 4}", i) for i in range(n)]
    documents = spark.createDataFrame([(i, None if i == 5 else f"é{i}", s) for s, i in rows], "doc_id long, text string, source string")
    got = sharding.document_shards(documents, shards=7).collect()
    assert sorted(r.doc_id for r in got) == list(range(n))
    slots, mixture = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
        text = "" if r.doc_id == 5 else f"é{r.doc_id}"
        assert r.size == len(text.encode()) + 1 and r.text_crc32 == zlib.crc32(text.encode())
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    total = Counter(s for s, _ in rows)
    assert all(abs(mixture[k, s] - total[s] / 7) <= 2 for k in range(7) for s in total)
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.document_shards(documents.repartition(5), shards=7).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in got}
    assert sharding.document_shards(documents.where("false")).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=60))
def test_bins_hold_and_bound_is_valid(lengths):
    lengths = np.array(lengths)
    bins, room = packing.best_fit(lengths, 40)
    assert (np.bincount(bins, lengths) + room == 40).all() and (room >= 0).all()
    assert -(-lengths.sum() // 40) <= packing.least_bins(lengths, 40) <= len(room)


def test_bound_sees_what_the_volume_does_not():
    assert packing.least_bins(np.array([21] * 10), 40) == 10
    assert packing.least_bins(np.array([30, 30, 11, 11]), 40) == 3


def test_sequences_hold_whole_documents(table, texts):
    rows = [None, "", " ", "<|endoftext|> a", "<|EndOfText|>", "İstanbul ΣΑΣ é ﬁ 　x y", *texts[:80], texts[0]]
    got = packing.packed_documents(table(rows), length=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    parts = defaultdict(list)
    for r in got:
        parts[r.doc_id].append(r)
    for i, t in enumerate(rows):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(parts[i], key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in pieces] == [(a, len(ids[a : a + 256]), zlib.crc32(ids[a : a + 256].tobytes())) for a in range(0, len(ids), 256)]
    check_sequences(got, 256)


def test_sequences_can_be_rebuilt_from_the_ids(table, texts):
    rows = [None, "", *texts[:60], texts[0]]
    got = packing.packed_documents(table(rows, [*range(len(rows) - 1), 0]), length=256, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    check_sequences(got, 256)
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in got)
    sequences = defaultdict(dict)
    for r in got:
        sequences[r.sequence_id][r.offset] = r.ids
    packed = b"".join(b"".join(ids for _, ids in sorted(s.items())) for s in sequences.values())
    want = Counter(i for t in rows for i in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
    assert Counter(np.frombuffer(packed, "<u4").tolist()) == want


def check_sequences(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for s in sequences.values():
        ends = np.cumsum([n for _, n in sorted(s)])
        assert [a for a, _ in sorted(s)] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(sequences)


def test_groups_exchange_until_the_packing_is_tight(spark):
    items = spark.range(3000).selectExpr("id", "1 + pmod(xxhash64(id), 60) length")
    got = packing.pack(items, 100, group_items=200).collect()
    assert len(got) == 3000
    bound = packing.least_bins(np.array([r.length for r in got]), 100)
    assert check_sequences(got, 100) <= bound * 1.01 + 1
    assert packing.pack(items.where("false"), 100).count() == 0
