"""Quality scores by held-out accuracy, quality rules against direct counts.  All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np

from shopscope.llm.quality_ranking import features, held_out, learn_quality, quality_score, without_poor_documents
from shopscope.llm.quality_rules import CHARACTER_SHARES, COMMON_WORDS, corpus_quality_rules, judge_documents

WORD = r"[^\x20\x09-\x0D]+"


def sound(rng, lang="en", n=None):
    syllables = ["ra", "ti", "mon", "sel", "der", "ka"]
    words = [rng.choice(list(COMMON_WORDS[lang])) if rng.random() < 0.4 else "".join(rng.choices(syllables, k=rng.randrange(1, 4)))
             for _ in range(n or rng.randrange(60, 200))]
    return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, len(words), 9))


def junk(rng):
    mark = rng.choice(["###", "!!", " |", "$$$"])
    return " ".join(w + mark for w in sound(rng).upper().split())


def test_scores_tell_unseen_junk_from_text(spark):
    rng = random.Random(7)
    rows = [(i, junk(rng) if i % 6 == 0 else sound(rng), int(i % 6 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", None), (901, "", None)],
                                 "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (5, None), (5, 1)], "doc_id long, quality int")
    swapped = labels.withColumn("quality", (1 - labels.quality)).where(held_out()).unionByName(labels.where(~held_out()))
    model = learn_quality(docs, labels)
    assert (learn_quality(docs, swapped).weights == model.weights).all()  # labels held out are never used
    found = {r.doc_id: r for r in docs.select("doc_id", held_out().alias("out"), quality_score(model, docs.text).alias("value")).collect()}
    unseen = [(found[i].value >= 0.5) == (q == 1) for i, _, q in rows if found[i].out]
    assert len(unseen) > 150 and sum(unseen) >= 0.98 * len(unseen)
    assert all(0 <= r.value <= 1 for r in found.values())
    kept = without_poor_documents(docs, labels)
    assert kept.columns == docs.columns and abs(kept.where("doc_id < 600").count() - 500) < 8


def test_the_model_comes_from_all_pairs_of_labelled_documents(spark):
    rng = random.Random(12)
    rows = [(i, junk(rng) if rng.random() < (0.6 if i % 4 == 0 else 0.3) else sound(rng), int(i % 4 > 0)) for i in range(300)]
    docs, labels = (spark.createDataFrame([(r[0], r[k]) for r in rows], f"doc_id long, {name}").repartition(3) for k, name in ((1, "text string"), (2, "quality int")))
    learned = {r.doc_id for r in labels.where(~held_out()).collect()}
    x, good = np.array([features(t.encode()) for i, t, _ in rows if i in learned]), np.array([q == 1 for i, _, q in rows if i in learned])
    scale = x.std(axis=0) + 1e-9
    differences = ((x[good][:, None] - x[~good]) / scale).reshape(-1, x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(20):
        wrong = 1 / (1 + np.exp(differences @ weights))
        curve = (differences * (wrong * (1 - wrong))[:, None]).T @ differences / len(differences) + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, 1e-3 * weights - differences.T @ wrong / len(differences))
    model = learn_quality(docs, labels)
    assert np.abs(model.weights * scale - weights).max() < 0.01 * np.abs(weights).max()
    strengths, bad = np.sort(x @ model.weights), int((~good).sum())
    assert math.isclose(model.threshold, strengths[bad - 1:bad + 1].mean(), rel_tol=1e-9)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert without_poor_documents(docs, labels).count() == 2
    assert without_poor_documents(docs.limit(0), labels).count() == 0


def counts(text):
    words = re.findall(WORD, text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_rules(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t\n", "one", "a " * 8, "a " * 9, "same line of text\n" * 40, "b\x1cc é d # <b>\n\n b", "long " * 30000]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    texts += [" \n".join(rng.choices(["x y", "z # 1", "", "w"], k=20)) for _ in range(10)]
    good, bad = len(texts), len(texts) + 60
    texts += [sound(rng, rng.choice(["en", "de", "fr", "es"]), 150) for _ in range(60)] + [junk(rng) for _ in range(6)]
    docs = spark.createDataFrame([(i, t, None, False) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept boolean")
    docs = docs.selectExpr("doc_id", "text", f"CASE WHEN doc_id BETWEEN {good} AND {bad} THEN 'en' END AS lang", "kept")
    rows = {r.doc_id: r for r in judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(text), text
        assert not (r.kept and r.base_failed)
    assert not any(rows[i].kept for i in range(bad, len(texts)))
    assert judge_documents(docs.limit(0)).collect() == []


def test_rules_keep_each_language(spark):
    rng = random.Random(9)
    rows = [(i, sound(rng, lang, 150), lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 20)]
    rows += [(100 + i, text, None) for i, (_, text, _) in enumerate(rows[:8])]  # no language given
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert judge_documents(docs).where("kept").count() == len(rows)


#: Letters to make up words of, in scripts that Latin rules know nothing about.
SCRIPTS = {"ar": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "hi": "कखगघचछजझटठडतथदधनपफबमयरलवशसहािीुूेो", "ko": "가나다라마바사아자차카타파하은는이가을를", "ru": "абвгдежзийклмнопрстуфхцчшщыьэюя"}


def test_rules_keep_other_scripts_but_not_their_junk(spark):
    rng, rows = random.Random(10), []
    for lang, letters in SCRIPTS.items():
        for i in range(20):
            words = ["".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(120)]
            text = ". ".join(" ".join(words[j:j + 9]) for j in range(0, 120, 9))
            rows += [(len(rows), text, lang if i % 2 else None, True), (len(rows) + 1, " ".join(w + "###" for w in words), lang, False)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")).collect()
    assert {r.doc_id: r.kept for r in found} == {i: good for i, _, _, good in rows}


def test_distances_equal_a_plain_calculation(spark):
    def distance(p, q):
        mean = [(a + b) / 2 for a, b in zip(p, q)]
        return math.sqrt(sum(x * math.log2(x / m) for side in (p, q) for x, m in zip(side, mean) if x) / 2)

    text = "The cat, of 9 Lives and # the dog; " * 3
    words = text.split()
    letters = "".join(words)
    kinds = [sum(map(str.islower, letters)), sum(map(str.isupper, letters)), sum(map(str.isdigit, letters)), sum(x in ",;" for x in letters)]
    shares = [n / len(letters) for n in kinds]
    own = {w: sum(x.lower() == w for x in words) / len(words) for w in COMMON_WORDS["en"]}
    docs = spark.createDataFrame([(1, text, "en"), (1, text, "en")], "doc_id long, text string, lang string")
    for r in judge_documents(docs).collect():
        assert math.isclose(r.character_distance, distance([*shares, 1 - sum(shares)], [*CHARACTER_SHARES["en"], 0.0]), abs_tol=1e-6)
        assert math.isclose(r.word_distance, distance([*own.values(), 1 - sum(own.values())],
                                                      [*COMMON_WORDS["en"].values(), 1 - sum(COMMON_WORDS["en"].values())]), abs_tol=1e-6)


def test_rules_on_labelled_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = corpus_quality_rules(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").where("NOT base_failed").collect()
    good, bad = ([r.kept for r in rows if r.quality == quality] for quality in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)
