"""Count tokens by section or field of a document, from one encoding of the whole.

A tokenizer may join characters across a boundary, so sections encoded one by one would
count other tokens than the document has.  Here each document is encoded once, and the
tokens' places in the text are joined with those of its sections.  A token that crosses a
boundary counts for the section that holds most of its bytes, the first of them if several
hold as many.  The sections' counts therefore add up to the document's.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopscope.llm.common import read_documents, ship_package

#: How the vocabulary's texts are split before their bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast encoder's pattern search overflows its stack in longer runs of white space.
_LONG_SPACE = re.compile(r"\s{5000}")


@cache
def _encoder(folder: str) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """Encodes a text with the byte-level vocabulary in a folder; and its tokens' lengths in bytes."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    robust = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    robust.encode_special_tokens = True
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return robust.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)
    return encode, lengths


def attribute_tokens(token_lengths: np.ndarray, section_lengths: np.ndarray) -> np.ndarray:
    """Number of tokens of each section, for tokens and sections that both cover the text."""
    if not len(section_lengths):
        return np.zeros(0, np.int64)
    stops, ends = np.cumsum(token_lengths), np.cumsum(section_lengths)
    starts = stops - token_lengths
    first, last = np.searchsorted(ends, starts, "right"), np.searchsorted(ends, stops, "left")
    for i in np.flatnonzero(first < last).tolist():
        a, b = int(first[i]), int(last[i]) + 1
        begins = ends[a:b] - section_lengths[a:b]
        first[i] = a + int(np.argmax(np.minimum(ends[a:b], stops[i]) - np.maximum(begins, starts[i])))
    return np.bincount(first, minlength=len(section_lengths))


def section_tokens(pieces: Column, separator: str, folder: str) -> Column:
    """Tokens of each piece of a text, as array<long>.

    ``pieces`` are the text's sections or fields, in order; the text is all of them
    joined by ``separator``, which belongs to the piece before it.  Null pieces are empty.
    """
    def run(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        encode, lengths = _encoder(folder)
        counts = []
        for text, size in zip(texts.to_pylist(), sizes.to_pylist()):
            own = np.array(size or [], np.int64)
            own[:-1] += len(separator.encode())
            counts.append(attribute_tokens(lengths[np.array(encode(text or ""), np.int64)], own))
        return pa.array(counts, pa.list_(pa.int64()))

    whole = F.transform(pieces, lambda x: F.coalesce(x, F.lit("")))
    return F.arrow_udf(run, "array<long>")(F.array_join(whole, separator), F.transform(whole, lambda x: F.octet_length(x)))


def count_section_tokens(documents: DataFrame, pieces: Column, separator: str, folder: str) -> DataFrame:
    """For each piece of each document: doc_id, section (its number from 0), n_tokens, and
    the document's n_doc_tokens.

    A document whose array of pieces is null or empty has one row without section and no
    tokens.  Repeated rows are counted one by one; other columns are left out.
    """
    ship_package(documents.sparkSession)
    counted = documents.select("doc_id", section_tokens(pieces, separator, folder).alias("counts"))
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    return (counted.select("doc_id", F.coalesce(total, F.lit(0)).alias("n_doc_tokens"), F.posexplode_outer("counts").alias("section", "n_tokens"))
            .select("doc_id", "section", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), "n_doc_tokens"))


def corpus_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read_documents(spark, tables_dir), F.split("text", "\n"), "\n", os.environ["TOKENIZER_DIR"])
