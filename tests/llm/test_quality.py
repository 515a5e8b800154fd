"""Quality counts against plain Python, and verdicts on made-up prose and junk."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from daycast.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(1)
    rows = [None, "", " \n\t", "a", "a b c a b c", "a a a a", "x\n\nx\n x\r\nx", "é é | <b> #", "a b c d a b c d a b", "\x0b1 2 3\x0c1 2 3 4"]
    rows += [" ".join(rng.choices("abcde", k=rng.randrange(200))).replace("e a", "e\na") for _ in range(60)]
    table = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(rows)], "doc_id long, text string, lang string, words int")
    got = {r.doc_id: r for r in quality.quality_report(table).collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(rows):
        want = counts(t)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert quality.quality_report(table.where("false")).count() == 0


def test_distance_is_jensen_shannon(spark):
    a, b = [3, 0, 5, 2], [1, 4, 0, 15]
    p, q = [x / sum(a) for x in a], [x / sum(b) for x in b]
    part = lambda p, q: sum(x * math.log2(2 * x / (x + y)) for x, y in zip(p, q, strict=True) if x)
    row = spark.createDataFrame([(a, b, a)], "a array<long>, b array<long>, c array<long>").select(quality.distance(F.col("a"), F.col("b")), quality.distance(F.col("a"), F.col("c"))).first()
    assert math.isclose(row[0], math.sqrt((part(p, q) + part(q, p)) / 2), rel_tol=1e-12) and row[1] == 0


def test_junk_strays_from_its_language(spark):
    rng = random.Random(2)
    small = {"en": ["the", "of", "and", "to", "in", "a"], "de": ["der", "die", "und", "in", "den", "von"]}

    def prose(lang, n=300):
        word = lambda: rng.choice(small[lang]) if rng.random() < 0.4 else "".join(rng.choices("abdeginorst", k=rng.randrange(4, 10)))
        return " ".join(word() + ("." if rng.random() < 0.1 else "") for _ in range(n))

    rows = [(i, prose("en" if i % 3 else "de"), "en" if i % 3 else "de") for i in range(120)]
    junk = [prose("en").upper().replace(" ", "!! "), prose("en").replace(" ", " | "), prose("de"), " ".join("".join(rng.choices("bcdfg", k=6)) for _ in range(300))]
    rows += [(1000 + i, t, "en") for i, t in enumerate(junk)]
    rows += [(2000, junk[0], None), (2001, " ".join(junk[0].split()[:60]), "en")]
    got = {r.doc_id: r for r in quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].kept for i in range(120))
    assert not any(got[1000 + i].kept for i in range(4))
    # A language with a single text is like itself, and a short text is not judged by its words.
    assert got[2000].word_distance == 0 and got[2001].word_distance is None


def test_every_language_and_long_words_have_a_reference(spark):
    # Made-up texts: a language whose common words are long, and one with a single document among thousands.
    rows = [(i, "de", "zwischen ohne gegenüber " * 5) for i in range(2000)] + [(5000, "xx", "selten sehr")]
    common = {r.language: r.common for r in quality.common_words(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()}
    hashes = lambda *said: sorted(spark.createDataFrame([(w,) for w in said], "w string").selectExpr("xxhash64(w)").toPandas().iloc[:, 0])
    assert common == {"de": hashes("zwischen", "ohne", "gegenüber"), "xx": hashes("selten", "sehr")}
