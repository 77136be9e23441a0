"""Token files against direct encoding, and the block format's round trip."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopscope.llm.token_files import ChunkEncoder, pack_segment, read_ids, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER, ENCODER = Tokenizer.from_file(PATH), ChunkEncoder(PATH)


def direct(text):
    return np.array(TOKENIZER.encode(text or "", add_special_tokens=False).ids, "<u4")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aBcdÉßñİŉµ., "), max_size=40) | st.text(st.sampled_from("aB'st \n\t ́ΣσéİßK12.,!<|>"), max_size=40) | st.text(max_size=30))
def test_chunks_give_the_ids_of_the_whole_text(text):
    assert ENCODER.encode(text) == direct(text).tobytes()


def test_segments_unpack_to_what_was_packed():
    rng = np.random.default_rng(1)
    for n in (1, 7, 8192, 20000):
        for high in (1, 2, 50000, 2 ** 32):
            ids = rng.integers(0, high, n, dtype=np.uint64).astype("<u4")
            ids[rng.integers(0, n, n // 200)] = 2 ** 32 - 1
            packed = pack_segment(ids)
            assert (read_ids(packed, 0, n) == ids).all() and (read_ids(packed, n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_files_hold_every_document_in_order(spark, scratch):
    texts = [None, "", "Hello World!", "<|endoftext|> x", "the " * 30000, "  tail "] + [f"text {i} of many" for i in range(90)]
    docs = spark.createDataFrame([(i * 7 % 96, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)
    write_token_files(docs, PATH, 2, f"{scratch}/files")
    want, start = [], 0
    for doc_id, text in sorted((i * 7 % 96, t) for i, t in enumerate(texts)):
        ids = np.append(direct(text), 2).astype("<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect()] == want


def test_repeated_and_missing_ids_and_no_documents(spark, scratch):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), PATH, 2, f"{scratch}/odd")
    found = read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, 1] and [r.start for r in found] == [0, 1, 3, 5]
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), PATH, 2, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").collect() == []
