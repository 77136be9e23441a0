"""Tokens by section against a direct count over the encoder's own offsets."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopscope.llm.section_tokens import _encoder, attribute_tokens, count_section_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=12), st.lists(st.integers(1, 6), max_size=12))
def test_tokens_go_where_most_of_their_bytes_are(sections, tokens):
    text = [i for i, n in enumerate(sections) for _ in range(n)]
    tokens = tokens if sum(tokens) <= len(text) else []
    if len(text) > sum(tokens):
        tokens = tokens + [len(text) - sum(tokens)]
    want, at = [0] * len(sections), 0
    for n in tokens:
        part = text[at:at + n]
        want[max(sorted(set(part)), key=part.count)] += 1
        at += n
    assert attribute_tokens(np.array(tokens, np.int64), np.array(sections, np.int64)).tolist() == want


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab'st \n\t éß12.,!<|endoftext|>"), max_size=40) | st.text(max_size=30))
def test_lengths_add_up_to_the_text(text):
    encode, lengths = _encoder(FOLDER)
    ids = encode(text)
    assert ids == TOKENIZER.encode(text, add_special_tokens=False).ids
    assert lengths[np.array(ids, np.int64)].sum() == len(text.encode())


def test_lines_of_documents(spark):
    texts = [None, "", "one line", "a\n\n\nb\n", "  deep\n    code()\n\n\n\n  x", "é" * 3000, " " * 300_000 + "\nend", "many words\n" * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, section int")
    rows = count_section_tokens(docs, F.split("text", "\n"), "\n", FOLDER).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section or 0)
        total = len(TOKENIZER.encode(text or "", add_special_tokens=False).ids)
        assert sum(r.n_tokens for r in own) == total == own[0].n_doc_tokens
        assert [r.section for r in own] == (list(range(text.count("\n") + 1)) if text is not None else [None])


def test_fields_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "A title", None, "the body"), (1, "A title", None, "the body")], "doc_id int, title string, notes string, text string")
    fields = F.array("title", "notes", "text")
    rows = count_section_tokens(docs, fields, " ", FOLDER).collect()
    assert sorted((r.section, r.n_tokens) for r in rows) == [(0, 3), (0, 3), (1, 0), (1, 0), (2, 2), (2, 2)]
    assert count_section_tokens(docs.limit(0), fields, " ", FOLDER).collect() == []
