"""Attribute the tokens of whole documents to their sections.

A document is encoded once, as a whole, since its sections encoded apart would
give other tokens. The tokens' spans are then joined to the sections' spans. A
token that crosses a boundary counts for the section that holds most of its
bytes, and for the earlier one if two hold as many, so the counts of the
sections always add up to those of the document.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

from daycast.llm.text import pieces, utf8

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding that a rank file describes and the length in bytes of each token; built once per process."""
    if (key := hash(ranks)) not in _encodings:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        lengths = np.zeros(max(merges.values()) + 1, np.int64)
        for token, rank in merges.items():
            lengths[rank] = len(token)
        _encodings[key] = tiktoken.Encoding("sections", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}), lengths
    return _encodings[key]


def attribute(token_lengths: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Tokens per section, given the tokens' lengths and where the sections end.

    A token belongs to the section that holds most of its bytes, the earlier
    one on a tie. ``cuts`` are ascending and end with the sum of the lengths.
    """
    ends = np.cumsum(token_lengths)
    starts = ends - token_lengths
    first = np.searchsorted(cuts, starts, "right")
    last = np.searchsorted(cuts, ends, "left")
    counts = np.bincount(first[first == last], minlength=len(cuts))
    for token in np.flatnonzero(first != last):
        inner = np.r_[starts[token], cuts[first[token] : last[token]], ends[token]]
        counts[first[token] + np.argmax(np.diff(inner))] += 1
    return counts


def count_tokens(documents: DataFrame, ranks: bytes, boundary: str = r"\n+") -> DataFrame:
    """Token counts of whole texts and of their sections: one row per document.

    A section ends after each match of ``boundary``. ``sections`` has, in
    order, the code points where each begins and ends, and its tokens. A null
    or empty text has no tokens and no sections; repeated rows each give a row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, lengths = encoding(shared.value)
        end_of_section = re.compile(boundary)
        for rows in pieces(batches):
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                if not text:
                    out.append((doc_id, 0, []))
                    continue
                ids = np.array(encoder.encode_ordinary(text), np.int64)
                ends = sorted({m.end() for m in end_of_section.finditer(text) if m.end()} | {len(text)})
                starts = [0, *ends[:-1]]
                cuts = np.cumsum([len(utf8(text[a:b])) for a, b in zip(starts, ends, strict=True)])
                tokens = attribute(lengths[ids], cuts).tolist()
                out.append((doc_id, len(ids), [{"start": a, "end": b, "tokens": n} for a, b, n in zip(starts, ends, tokens, strict=True)]))
            yield pd.DataFrame(out, columns=["doc_id", "n_tokens", "sections"])

    return documents.select("doc_id", "text").mapInPandas(count, "doc_id long, n_tokens long, sections array<struct<start:int,end:int,tokens:int>>")


def document_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of its paragraphs with the byte-level vocabulary.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``
    and is only read where this function is called.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return count_tokens(documents, file.read())
