"""Remove personal data and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Each value found is a protected entity, and so are the parts of it that other
values can share, such as the domain of an address. Any word of the same document
may reveal it even when the value itself is gone, so the corpus is asked how
strongly: the pointwise mutual information of word and entity, as a share of the
information that the entity itself carries, is 1 when the word occurs with that
entity only and about 0 when both are independent. For a value that occurs once,
this is the rarity of the word. Words beyond a first threshold are generalised,
words beyond a second are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daycast.llm.bit_table import bit_table, in_table, places
from daycast.llm.secrets import count_kind, span_text
from daycast.llm.text import find_words, pieces
from daycast.session import ensure_checkpoint_dir, new_job_dir

KINDS = ("email", "ip", "card", "phone")
#: Shares of an entity's information from which on a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole, so that a long run of them is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From each @, take the longest name before it and the longest domain after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def find_entities(text: str | None) -> list[Span]:
    """Personal data of a text by kind, then by start; the matches of one kind don't overlap."""
    if not text:
        return []
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def entity_parts(kind: str, value: str) -> list[str]:
    """The value in a form that doesn't depend on its writing, and the parts that others can share."""
    if kind == "email":
        name, _, domain = value.lower().partition("@")
        return [f"{name}@{domain}", f"{name}@", f"@{domain}"]
    if kind == "ip":
        numbers = [str(int(n)) for n in value.split(".")]
        return [f"ip:{'.'.join(numbers[:n])}" for n in (4, 3, 2)]
    digits = re.sub("[^0-9]", "", value)
    # The first six digits of a card name its issuer; a phone number's last four are the line.
    return [f"{kind}:{digits}", f"{kind}:{digits[:6] if kind == 'card' else digits[:-4]}-"]


def _words(text: str, spans: list[Span]) -> list[dict]:
    """The hash and place of each word that no entity touches."""
    w = find_words([text])
    point = np.r_[0, np.cumsum((np.frombuffer(w.data, np.uint8) & 0xC0) != 0x80)]
    starts, ends = point[w.starts], point[w.ends]
    touched = np.zeros(len(starts) + 1, np.int64)
    for _, a, b in spans:
        touched[np.searchsorted(ends, a, "right")] += 1
        touched[np.searchsorted(starts, b)] -= 1
    free = np.cumsum(touched)[:-1] == 0
    return [{"term": t, "start": a, "end": b} for t, a, b in zip(w.hashes.view(np.int64)[free].tolist(), starts[free].tolist(), ends[free].tolist(), strict=True)]


_FOUND = "row long, doc_id long, body long, spans array<struct<kind:string,start:int,end:int>>, parts array<long>, words array<struct<term:long,start:int,end:int>>"


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in pieces(batches):
        out = []
        for row, doc_id, text, body in zip(rows["row"], rows["doc_id"], rows["text"], rows["body"], strict=True):
            spans = find_entities(text)
            parts = {_signed(xxhash.xxh3_64_intdigest(p)) for k, a, b in spans for p in entity_parts(k, text[a:b])}
            out.append((row, doc_id, body, [{"kind": k, "start": a, "end": b} for k, a, b in spans], list(parts), _words(text, spans) if spans else []))
        yield pd.DataFrame(out, columns=["row", "doc_id", "body", "spans", "parts", "words"])


def _document_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of the terms occurs: ``term``, ``documents``.

    A bit table of fixed size keeps the words that are surely not asked for
    out of the shuffle.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bit_table(terms))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = np.unpackbits(shared.value).astype(bool)
        for rows in pieces(batches):
            w = find_words(rows["text"])
            hit = asked[places(w.hashes)]
            document = np.repeat(np.arange(len(rows)), np.diff(w.first))[hit]
            pairs = pd.DataFrame({"term": w.hashes.view(np.int64)[hit], "document": document}).drop_duplicates()
            yield pairs.groupby("term").size().reset_index(name="n")

    counted = documents.select("text").mapInPandas(count, "term long, n long")
    return counted.groupBy("term").agg(F.sum("n").alias("documents"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans to sanitise per document, ordered by kind and start: ``doc_id``, ``body``, ``spans``.

    ``body`` is the 64-bit hash of the text that the spans belong to.
    After the forms of personal data come the kinds ``generalise`` and
    ``remove``: words that reveal a value of their document. A null or empty text has
    none, and repeated rows each give a row. Documents without personal data are
    never touched.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_job_dir(spark, "personal-data")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.xxhash64("text").alias("body"))
    texts.mapInPandas(_scan, _FOUND).write.parquet(folder)
    found = spark.read.parquet(folder)
    total = max(found.count(), 1)
    parts = found.select("row", F.explode("parts").alias("part"))
    parts = parts.join(parts.groupBy("part").agg(F.count("*").alias("with_part")), "part")
    # All values that only one document has tell the same of its words, so one stands for them.
    parts = parts.select("row", F.when(F.col("with_part") == 1, F.col("row")).otherwise(F.col("part")).alias("part"), "with_part").distinct().checkpoint()
    # A word in more documents than this can't reach the first threshold, even if all that have the part have it.
    most = lambda with_part: F.pow(with_part, F.lit(GENERALISE)) * total ** (1 - GENERALISE) * 1.000001
    widest = parts.agg(F.max("with_part")).first()[0] or 0
    words = found.select("row", F.explode("words").alias("w")).select("row", "w.*")
    terms = _document_counts(documents, words.select("term").distinct()).where(F.col("documents") <= most(F.lit(widest))).checkpoint()
    words = words.where(in_table("term", bit_table(terms.select("term")))).join(terms, "term").checkpoint()
    both = words.select("row", "term", "documents").distinct().join(parts, "row").where(F.col("documents") <= most(F.col("with_part")))
    # What every document has carries no information.
    share = F.when(F.col("with_part") < total, F.log(F.col("together") * total / (F.col("with_part") * F.col("documents"))) / F.log(total / F.col("with_part")))
    counted = both.groupBy("part", "term", "with_part", "documents").agg(F.count("*").alias("together"))
    revealing = counted.select("part", "term", share.alias("share")).where(F.col("share") >= GENERALISE)
    marked = both.join(revealing, ["part", "term"]).groupBy("row", "term").agg(F.max("share").alias("share"))
    kind = F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise")
    marks = words.join(marked, ["row", "term"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct(kind.alias("kind"), F.col("start"), F.col("end")))).alias("marks"))
    both_kinds = F.concat("spans", F.coalesce("marks", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    return found.select("row", "doc_id", "body", "spans").join(marks, "row", "left").select("doc_id", "body", both_kinds.alias("spans"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Count the forms of personal data per document and list all spans.

    ``base_sha256`` is the digest of the forms' span list alone; it doesn't
    change with the corpus.
    """
    found = find_personal_data(documents).withColumn("base", F.filter("spans", lambda s: s["kind"].isin(list(KINDS))))
    return found.select("doc_id", *[count_kind("base", k) for k in KINDS], F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"))


def sanitised(text: str | Column, spans: str) -> Column:
    """The text with each span replaced: forms by their name, generalised words by ``[word]``, removed ones by nothing.

    Where spans overlap, the later one is cut off at the end of the earlier.
    """
    empty = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    name = lambda s: F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", "[word]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    text = F.col(text) if isinstance(text, str) else text

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["end"] + 1, F.greatest(s["start"] - done["end"], F.lit(0)))
        return F.struct(F.concat(done["text"], before, F.when(s["end"] > done["end"], name(s)).otherwise("")).alias("text"), F.greatest(done["end"], s["end"]).alias("end"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(ordered, empty, step, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))
