"""Phrases and their scores against a plain count, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopscope.llm import collocations as C


def _expected(docs, min_count, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts[lang or "und"][tuple(words[i:i + k])] += 1
    rows = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= min_count}
        inner = {(p[i:j], n) for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if (p, a) not in inner:
                score, _, l, r = min((1000 * a * sizes[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def _documents(seed):
    rng = random.Random(seed)
    words = ["a", "b", "C", "dé", "\x1cx", "漢", "the"]
    docs = [(rng.choice(["en", "en", "en", "de", None, "und"]),
             "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ","]) for _ in range(rng.randint(0, 60)))) for _ in range(200)]
    return docs + [("en", None), ("en", ""), ("en", " \t "), ("en", "very long text " * 5_000)] + [("fr", "one passage that many documents share")] * 150


@pytest.mark.parametrize("seed", range(2))
def test_equals_a_plain_count(spark, monkeypatch, seed):
    docs = _documents(seed)
    if seed:  # many ranges, and phrases that lie across them
        monkeypatch.setattr(C, "_DRAWN", 20)
        monkeypatch.setattr(C, "_HELD_SUFFIXES", 500)
    rows = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int").repartition(3)
    found = C.collocations(rows, min_count=15, top=70)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(docs, 15, 70)


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_rare_words_end_suffixes_before_they_are_sorted():
    rows = np.array([[1, 2, 3, 1, 0], [1, 2, 4, 1, 2], [1, 2, 3, 5, 2], [6, 2, 3, 1, 2], [1, 7, 3, 0, 0]], np.int32)
    words, numbers = C.without_rare_words(rows, np.array([1, 1, 2, 1, 1]), 2)
    assert words.tolist() == [[1, 2, 3, 0, 0], [1, 2, 0, 0, 0], [1, 2, 3, 5, 2]] and numbers.tolist() == [1, 1, 2]
