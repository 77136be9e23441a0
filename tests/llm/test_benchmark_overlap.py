"""Benchmark windows in documents against a direct search."""

import random
import re

from shopscope.llm import benchmark_overlap
from shopscope.llm.benchmark_overlap import find_benchmark_overlap, without_benchmark_documents


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for j in range(len(own) - len(part) + 1):
                if own[j:j + len(part)] == part:
                    hit |= set(range(j, j + len(part)))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_matches_direct_search(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["Aa", "b", "C3", "é", "dd,", "x-y", "İ"]
    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([1, 2, 3, 5, 6, 9]))) for i in range(6)] + [(7, None), (8, " !?"), (2, "b b b"), (9, "é é é é é é")]
    texts = [None, "", "...", "é " * 300] + [text(rng.randrange(60)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, overlap string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {i: expected(t, items, 5) for i, t in enumerate(texts)}
    for part_bytes in (4 << 20, 40):  # in one part, and in several
        monkeypatch.setattr(benchmark_overlap, "PART_BYTES", part_bytes)
        got = {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"])
               for r in find_benchmark_overlap(docs, bench, 5).collect()}
        assert got == want


def test_clean_documents_stay_and_tables_may_be_empty(spark):
    docs = spark.createDataFrame([(1, "one two three four", None), (None, "five six", "de"), (2, None, None)],
                                 "doc_id long, text string, lang string")
    bench = spark.createDataFrame([(1, "Three, four")], "item_id long, text string")
    kept = without_benchmark_documents(docs, bench)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, 2}
    assert without_benchmark_documents(docs, bench.limit(0)).count() == 3
    assert find_benchmark_overlap(docs.limit(0), bench).collect() == []
