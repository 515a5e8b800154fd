"""Proofs of a dataset manifest against a plain Merkle tree."""

import hashlib

import pytest

from daycast.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def way_up(levels, i):
    way = []
    for nodes in levels[:-1]:
        first = i // 16 * 16
        way.append((nodes[first:i], nodes[i + 1 : first + 16]))
        i //= 16
    return way


def leaf(row, text):
    parts = [None if v is None else str(v) for v in (*row[:4], text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in parts])


def expected(rows):
    """``rows``: doc_id, source, lang, n_chars, text, received."""
    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(by_source[s], key=lambda r: (r[0], leaf(r, r[4]))) for s in sources]
    trees = [tree([leaf(r, r[4]) for r in g]) for g in groups]
    top = tree([t[-1][0] for t in trees])
    found = []
    for k, g in enumerate(groups):
        for i, r in enumerate(g):
            way = way_up(trees[k], i) + way_up(top, k)
            node = leaf(r, r[5])
            for left, right in way:
                node = digest(*left, node, *right)
            found.append((r[0], leaf(r, r[4]), trees[k][-1][0], top[-1][0], digest(*[d for left, right in way for d in left + right]), node, node == top[-1][0]))
    return sorted(found)


@pytest.mark.parametrize("range_rows", [120, 50_000])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, range_rows):
    monkeypatch.setattr(manifest, "RANGE_ROWS", range_rows)
    # Sources of 1, 16, 17 and 300 rows, a null one, and enough of them for two levels of their own.
    sizes = {"big": 300, "é": 17, "even": 16, None: 3, **{f"s{k}": 1 for k in range(15)}}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows)
            text = None if i % 7 == 3 else "" if i % 11 == 0 else f"Text É {i}"
            rows.append((i, source, None if i % 3 else "de", None if i % 4 == 1 else i, text, text and text.lower() if i % 5 == 0 else text))
    rows += rows[:3]  # repeated rows are leaves of their own
    columns = "doc_id long, source string, lang string, n_chars long, text string, received string"
    table = spark.createDataFrame(rows, columns).selectExpr("*", "1 rank", "'x' digest").repartition(4)
    got = manifest.verification_report(table, "received").collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_one_document_and_none(spark):
    columns = "doc_id long, source string, lang string, n_chars long, text string"
    one = spark.createDataFrame([(1, None, None, None, None)], columns)
    (row,) = manifest.verification_report(one).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:1", "-", "-", "-", "-")
    assert row.verified and row.proof_sha256 == digest()
    assert manifest.verification_report(one.where("false")).count() == 0
