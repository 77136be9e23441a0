"""Rules that tell natural text from junk, in Spark's own functions.

The base rules count words, symbols, repeated lines and repeated passages.  Beyond them, a
document's kinds of characters and its common words are compared, as two histograms, with
those of its language by Jensen-Shannon distance.  The languages' histograms are fixed, so a
verdict never depends on other documents.  A language without any is judged by its characters
alone, which hardly differ between languages.  Short documents have histograms too coarse to
judge, so a minimum length guards them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.common import SPACES, read_documents, stored, word_array

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Words from which on the histograms decide.  Junk exceeds both distances; a list of names
#: or numbers in sound text exceeds one.
MIN_JUDGED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.19
MAX_WORD_DISTANCE = 0.19

#: Letters that aren't capitals, of any script, with their marks.
_SMALL_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
#: Other kinds of characters: capitals, digits, sentence marks; all others are one more.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:'\"()\-،؛؟।。、，]")
#: Usual shares of small letters, capitals, digits and sentence marks in running text.
CHARACTER_SHARES = {
    "de": (0.90, 0.06, 0.01, 0.03),
    "en": (0.93, 0.03, 0.01, 0.03),
    "es": (0.94, 0.02, 0.01, 0.03),
    "fr": (0.93, 0.02, 0.01, 0.04),
}
#: Frequent function words with their usual shares of all words in running text.
COMMON_WORDS = {
    "de": {"der": 0.030, "die": 0.030, "und": 0.025, "in": 0.017, "den": 0.011, "von": 0.009, "zu": 0.009, "das": 0.008, "mit": 0.008, "ist": 0.008},
    "en": {"the": 0.060, "of": 0.030, "and": 0.027, "to": 0.025, "a": 0.021, "in": 0.019, "is": 0.010, "that": 0.010, "for": 0.009, "was": 0.008},
    "es": {"de": 0.060, "la": 0.037, "que": 0.029, "el": 0.027, "en": 0.025, "y": 0.024, "los": 0.016, "se": 0.011, "del": 0.011, "las": 0.010},
    "fr": {"de": 0.045, "la": 0.028, "le": 0.022, "et": 0.022, "les": 0.018, "des": 0.015, "en": 0.013, "un": 0.011, "une": 0.010, "que": 0.010},
}
_ALL_WORDS = sorted(set().union(*COMMON_WORDS.values()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and deep the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of so many words that the array holds twice or more."""
    def pairs(spans: Column, apart: int) -> Column:
        """Hashes of the elements that lie so far apart, which are hashes of longer spans."""
        n = F.size(spans) - apart
        return F.zip_with(F.slice(spans, F.lit(1), n), F.slice(spans, F.lit(1 + apart), n), lambda a, b: F.xxhash64(a, b))

    def windows(spans: Column, length: int, then: Callable[[Column], Column]) -> Column:
        """Doubles the spans' length until two of them make up a window, maybe overlapping."""
        if 2 * length >= window:
            return _let(pairs(spans, window - length), then)
        return _let(pairs(spans, length), lambda longer: windows(longer, 2 * length, then))

    def repeats(ordered: Column) -> Column:
        """Places of the windows that have an equal one beside them in order of hash."""
        def same(x: Column, i: Column) -> Column:
            return F.get(ordered, i)["hash"].eqNullSafe(x["hash"])
        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["place"]))

    def covered(places: Column) -> Column:
        rest = F.size(places) - 1
        steps = F.zip_with(F.slice(places, 2, rest), F.slice(places, 1, rest), lambda later, place: F.least(later - place, F.lit(window)))
        return F.aggregate(steps, F.lit(window), lambda total, x: total + x)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), _let(ordered, lambda o: _let(repeats(o), covered))).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > window, _let(hashes, lambda h: windows(h, 1, count))).otherwise(0)


def _counts(documents: DataFrame) -> DataFrame:
    """One row of counts for each document; no text."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "lang", text.alias("text"), word_array(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    letters = F.array_join("words", "")
    forms = _ALL_WORDS + [x.capitalize() for x in _ALL_WORDS]
    common = F.transform(F.filter("words", lambda x: x.isin(forms)), lambda x: F.lower(x))
    rows = rows.withColumns({"lines": lines, "letters": letters, "common": common})
    rows = rows.withColumn("others", F.regexp_replace("letters", _SMALL_LETTERS, ""))
    classes = [F.length("letters") - F.length("others"), *(F.regexp_count("others", F.lit(c)) for c in CHARACTER_CLASSES)]
    found = [F.size("common") - F.size(F.array_remove("common", x)) for x in _ALL_WORDS]
    return rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), F.length("letters").cast("long").alias("word_chars"),
        F.regexp_count("others", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(*classes).cast("array<bigint>").alias("characters"), F.array(*found).cast("array<bigint>").alias("common_words"))


def _shares(counts: Column, total: Column) -> Column:
    """Counts and what they leave of the total, as shares of it."""
    rest = F.greatest(total - F.aggregate(counts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))
    return F.transform(F.concat(counts, F.array(rest)), lambda x: x / total)


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Between two arrays of shares: 0 if they are equal, 1 if nothing is common."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2), F.lit(0.0), lambda a, x: a + x)))


def _distance(shares: Column, references: dict[str, list[float]]) -> Column:
    """To the document's language; if that isn't known, to the nearest one."""
    to = {lang: jensen_shannon_distance(shares, F.array(*map(F.lit, [*own, max(0.0, 1 - sum(own))]))) for lang, own in references.items()}
    nearest = F.array_min(F.array(*to.values()))
    return reduce(lambda other, lang: F.when(F.col("lang") == lang, to[lang]).otherwise(other), to, nearest)


def judge_documents(documents: DataFrame) -> DataFrame:
    """For each document (doc_id, lang, text): the base rules' counts, whether it fails
    them, its two distances, and whether it is kept.

    Null and empty texts have no words and fail; their distances are null.  Repeated rows each
    get the same verdict.  Other columns are left out.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = stored(_counts(documents).withColumn("base_failed", failed), "text-counts")
    words = {lang: [own.get(x, 0.0) for x in _ALL_WORDS] for lang, own in COMMON_WORDS.items()}
    judged = counts.withColumns({
        name: _distance(F.when(F.col(total) > 0, _shares(F.col(parts), F.col(total))), references)
        for name, parts, total, references in (("character_distance", "characters", "word_chars", CHARACTER_SHARES),
                                               ("word_distance", "common_words", "n_words", words))})
    near = (F.col("character_distance") <= MAX_CHARACTER_DISTANCE) | (F.col("word_distance") <= MAX_WORD_DISTANCE)
    kept = ~F.col("base_failed") & ((F.col("n_words") < MIN_JUDGED_WORDS) | near)
    return judged.withColumn("kept", kept).drop("lang", "characters", "common_words")


def corpus_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return judge_documents(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
