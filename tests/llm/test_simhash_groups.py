"""Fingerprints and groups against direct computation over all pairs."""

import random

import xxhash

from shopscope.llm.simhash_groups import (connected_groups, fingerprint, fingerprint_groups, near_duplicate_groups,
                                          one_document_of_each_group)


def plain_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    value = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
    return value - (value >> 63 << 64)


def roots(values, bits):
    parent = {v: v for v in values}
    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a in parent:
        for b in parent:
            if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {v: find(v) for v in values}


def test_fingerprints():
    rng = random.Random(2)
    for text in [None, "", " \n", "One", "É é a b", "a\x1cb c d e"] + [" ".join(rng.choices(["Ab", "c", "dé", "F"], k=rng.randrange(1, 40))) for _ in range(50)]:
        assert fingerprint((text or "").encode(), 4) == plain_fingerprint(text, 4)


def test_groups_of_clustered_fingerprints(spark):
    rng = random.Random(4)
    values = {0}
    for _ in range(25):  # clusters wander off bit by bit, some dense and some in chains
        v = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            for _ in range(rng.randrange(7)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
    values = [v - (v >> 63 << 64) for v in values]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(4)
    for bits in (2, 4, 5):
        want = roots(values, bits)
        got = {r.fingerprint: r.root for r in fingerprint_groups(df, bits).collect()}
        assert got == want


def test_long_chain_is_one_group(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1002), (1001, 1002)]
    found = {r.value: r.root for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000, 1002: 1000}


def test_documents_with_odd_rows(spark):
    long = "word soup " * 50 + "and an end"
    rows = [(5, long, "a"), (3, long.upper(), "b"), (3, long.upper(), "b"), (None, long, None), (9, None, None), (8, "", ""),
            (None, "on its own without any id", None), (7, "quite another text about other things", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (None, 3), (9, 8), (8, 8), (None, None), (7, 7)], key=str)
    kept = one_document_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 7, 8, None]
    assert near_duplicate_groups(docs.limit(0)).collect() == [] == one_document_of_each_group(docs.limit(0)).collect()
