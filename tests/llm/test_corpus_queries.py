"""What the corpus queries and the pipeline return, against plain calculations.

The tables are made up for the tests, with repeated passages, near copies, junk and odd rows.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from shopscope.llm import benchmark_overlap, kd_shards, quality_ranking, repeated_phrases, simhash_groups, source_mixture, token_files
from tests.llm.test_quality import junk, sound

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    texts = [junk(rng) if i % 10 == 9 else sound(rng) for i in range(200)]
    passage = sound(rng, n=45)
    for i in (3, 30, 31):
        texts[i] += f"\n{passage} " + texts[i + 1]
    texts[50] = texts[51] = texts[52]  # copies
    texts[60] = texts[61] + " end"  # a near copy
    items = [("b", sound(rng, n=14)), ("a", sound(rng, n=30)), ("short", "Four quite unusual words"), ("none", None), ("empty", "...")]
    texts[70] += " " + items[1][1].upper() + "!"
    texts[71] += " four, quite; unusual WORDS " + items[0][1]
    texts += [None, "", " \n\t", "word", "long text " * 20_000]
    docs = [(i, text, ["en", None][i % 7 == 0], ["web", "web", "web", "book", None][i % 5], i) for i, text in enumerate(texts)]
    return docs, items, [(i, int(i % 10 != 9)) for i in range(200)]


@pytest.fixture(scope="module")
def tables(spark, corpus, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs, items, labels = corpus
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, overlap int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def covered(words, width, hit):
    return {j for i in range(len(words) - width + 1) if hit(tuple(words[i:i + width])) for j in range(i, i + width)}


def test_repeated_passages(spark, corpus, tables):
    words = {doc_id: re.findall(WORD, text or "") for doc_id, text, *_ in corpus[0]}
    windows = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    found = rows(repeated_phrases.corpus_without_repeats(spark, tables))
    for doc_id, own in words.items():
        gone = covered(own, 35, lambda window: windows[window] > 1)
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        r = found[doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_benchmark_passages(spark, corpus, tables):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for item_id, text in corpus[1]:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(item_id)
    found = rows(benchmark_overlap.benchmark_overlap_report(spark, tables))
    for doc_id, text, *_ in corpus[0]:
        own, hit, items = words(text), set(), set()
        for width in {len(w) for w in windows}:
            hit |= covered(own, width, windows.__contains__)
            items |= {x for i in range(len(own) - width + 1) for x in windows.get(tuple(own[i:i + width]), ())}
        r, ids = found[doc_id], ",".join(sorted(items))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(own), len(hit), len(items), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))


def test_near_copies(spark, corpus, tables):
    def fingerprint(text):
        words = re.findall(WORD.encode(), re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3) if words else 0)]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {doc_id: fingerprint(text) for doc_id, text, *_ in corpus[0]}
    groups = {doc_id: doc_id for doc_id in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and groups[a] != groups[b]:
                old, new = max(groups[a], groups[b]), min(groups[a], groups[b])
                groups = {d: new if g == old else g for d, g in groups.items()}
    found = rows(simhash_groups.corpus_near_duplicates(spark, tables))
    assert {d: (r.fingerprint, r.component_id) for d, r in found.items()} == {d: (f"{prints[d]:016x}", groups[d]) for d in prints}


def test_token_files(spark, corpus, tables):
    encode, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode, 0
    found = rows(token_files.corpus_token_files(spark, tables))
    for doc_id, text, *_ in corpus[0]:
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert (found[doc_id].start, found[doc_id].n_tokens, found[doc_id].ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def test_scores_mixture_and_shards(spark, corpus, tables):
    size = {doc_id: len(re.findall(WORD, text or "")) for doc_id, text, *_ in corpus[0]}
    scores = rows(quality_ranking.corpus_quality(spark, tables))
    assert all((r.predicted, r.held_out) == (int(r.score >= 0.5), zlib.crc32(str(d).encode()) % 3 == 1) and 0 <= r.score <= 1 for d, r in scores.items())
    mixed = rows(source_mixture.corpus_mixture(spark, tables))
    sources = defaultdict(list)
    for doc_id, _, _, source, _ in corpus[0]:
        sources[source].append(doc_id)
    for source, ids in sources.items():
        total = sum(size[d] for d in ids)
        assert {(mixed[d].size, mixed[d].source_size) for d in ids} == {(size[d], total) for d in ids}
        assert all(mixed[d].taken <= 3 * size[d] for d in ids) and len({mixed[d].target for d in ids}) == 1
        assert abs(sum(mixed[d].taken for d in ids) - mixed[ids[0]].target) <= max(size[d] for d in ids)
    assert mixed == rows(source_mixture.corpus_mixture(spark, tables))
    shards, slots = rows(kd_shards.corpus_shards(spark, tables)), defaultdict(list)
    for doc_id, text, *_ in corpus[0]:
        data, r = (text or "").encode(), shards[doc_id]
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data)) and 0 <= r.shard < 8
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline(spark, corpus, tables):
    result = corpus_pipeline.run(spark, tables)
    docs = {d[0]: d for d in corpus[0]}
    found = result.collect()
    assert result.columns[:5] == ["doc_id", "text", "lang", "source", "overlap"]
    assert all(tuple(r)[:5] == docs[r.doc_id] for r in found)  # nothing is changed on the way
    kept = {r.doc_id for r in found}
    assert not kept & {70, 71} and len(kept & {50, 51, 52}) <= 1 and not any(i % 10 == 9 for i in kept if i < 200)


def test_pipeline_without_documents(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
