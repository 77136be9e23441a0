"""Find the licence of every file: its own, or that of the nearest directory above it.

Texts are compared by the cosine of their TF-IDF vectors; document frequencies are counted
over all files.  Licence files are compared as a whole with full licence texts.  In every
file, overlapping runs of words, also across line breaks, are compared with the notices by
which licences are named.  Words that tell versions and variants apart must agree.  A file
without a licence of its own takes that of the nearest directory above it that has a licence
file, which is ``UNKNOWN`` if that file isn't recognised.

Only Spark's own functions touch the files.  What the driver handles is the wording of the
licences, a list of fixed size.
"""

from __future__ import annotations

import json
import math
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.common import read_documents, stored

MIN_SIMILARITY = 0.7
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
UNKNOWN = "unknown"

#: Words that tell licences, versions and variants apart: a run must have the same ones as the notice.
TELLING = [*"123456789", "v2", "v3", "gpl", "lgpl", "agpl", "lesser", "library", "affero", "cc", "nc", "noncommercial", "sa",
           "sharealike", "nd", "noderivatives", "noderivs", "apache", "bsd", "isc", "mit", "mozilla", "mpl"]


def _gnu(kind: str, short: str, version: str) -> tuple[str, ...]:
    name = f"GNU {kind}General Public License"
    return (f"{name} Version {version}", f"licensed under the {name}, version {version}", f"version {version} of the {name}",
            f"GNU {short} version {version}", f"GNU {short} v{version}", f"licensed under the {short} version {version}",
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
            f"Foundation, either version {version} of the License, or (at your option) any later version",
            f"you can redistribute it and/or modify it under the terms of the {name} version {version} as published by the "
            "Free Software Foundation")


def _creative_commons(variant: str, short: str) -> tuple[str, ...]:
    return (f"Licensed under CC {short} 4.0", f"CC {short} 4.0", f"Creative Commons {variant} 4.0 International")


#: Notices by which licences are named or that only they contain, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "BSD 2-Clause License"),
    "BSD-3-Clause": ("may be used to endorse or promote products derived from this software without specific prior written permission",
                     "BSD 3-Clause License"),
    "CC-BY-4.0": _creative_commons("Attribution", "BY"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-ND-4.0": _creative_commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    "CC-BY-NC-SA-4.0": _creative_commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-ND-4.0": _creative_commons("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "BY-SA"),
    "GPL-2.0": _gnu("", "GPL", "2"),
    "GPL-3.0": _gnu("", "GPL", "3"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "ISC License"),
    "LGPL-2.0": _gnu("Library ", "LGPL", "2"),
    "LGPL-2.1": _gnu("Lesser ", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "LGPL", "3"),
    "MIT": ("MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Mozilla Public License Version 2.0"),
}

#: The full text that a licence has or differs from in few words, and a phrase of its own.
FULL_TEXTS = {
    "AGPL-3.0": ("GPL-3.0", "gnu affero general public license version 3"),
    "Apache-2.0": ("Apache-2.0", "apache license version 2 0"),
    "BSD-2-Clause": ("BSD-2-Clause", "redistribution and use in source and binary forms"),
    "BSD-3-Clause": ("BSD-3-Clause", "endorse or promote products"),
    "CC-BY-4.0": ("CC-BY-SA-4.0", "attribution 4 0 international"),
    "CC-BY-NC-4.0": ("CC-BY-SA-4.0", "attribution noncommercial 4 0 international"),
    "CC-BY-NC-ND-4.0": ("CC-BY-SA-4.0", "attribution noncommercial noderivatives 4 0 international"),
    "CC-BY-NC-SA-4.0": ("CC-BY-SA-4.0", "attribution noncommercial sharealike 4 0 international"),
    "CC-BY-ND-4.0": ("CC-BY-SA-4.0", "attribution noderivatives 4 0 international"),
    "CC-BY-SA-4.0": ("CC-BY-SA-4.0", "attribution sharealike 4 0 international"),
    "GPL-2.0": ("GPL-2.0", "gnu general public license version 2"),
    "GPL-3.0": ("GPL-3.0", "gnu general public license version 3"),
    "ISC": ("ISC", "distribute this software for any purpose with or without fee"),
    "LGPL-2.1": ("LGPL-2.1", "gnu lesser general public license version 2 1"),
    "LGPL-3.0": ("LGPL-3.0", "gnu lesser general public license version 3"),
    "MIT": ("MIT", "permission is hereby granted free of charge"),
    "MPL-2.0": ("MPL-2.0", "mozilla public license version 2 0"),
}

#: A word that rules a licence out: the three-clause BSD licence contains the one of two clauses.
RULED_OUT_BY = {"BSD-2-Clause": "endorse"}


def terms(text: Column) -> Column:
    """Lower-case words of a text, without punctuation."""
    return F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda x: x != "")


def _constant(value: object, kind: str) -> Column:
    """A constant that planning sees as one value, however many parts it has."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _template_terms(documents: DataFrame, texts: list[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    """(licence, terms) of each template, split as the files are."""
    lines = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(text).alias("text")) for name, text in texts))
    rows = documents.sparkSession.range(1).select(F.inline(lines)).select("name", terms(F.col("text"))).collect()
    return [(name, words) for name, words in rows]


def _rarities(documents: DataFrame, vocabulary: list[str]) -> tuple[dict[str, float], float]:
    """Inverse document frequency of the templates' terms, and that of a term never seen."""
    seen = documents.select(F.array_intersect(terms(F.col("text")), _constant(vocabulary, "array<string>")).alias("terms"))
    rows = seen.select(F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce("terms", F.array()))).alias("term")).groupBy("term").count().collect()
    counts = {term: n for term, n in rows}
    total = counts.get(None, 0)
    return {x: math.log((total + 1) / (counts.get(x, 0) + 1)) + 1 for x in vocabulary}, math.log(total + 1) + 1


def _vectors(lines: list[tuple[str, list[str]]], rarity: dict[str, float]) -> list[tuple[str, dict[str, float]]]:
    """TF-IDF vectors of length 1."""
    out = []
    for name, words in lines:
        vector = {x: words.count(x) * rarity[x] for x in sorted(set(words))}
        length = math.hypot(*vector.values())
        out.append((name, {x: w / length for x, w in vector.items()}))
    return out


def _needed_terms(vectors: list[tuple[str, dict[str, float]]], rarity: dict[str, float], least: float) -> list[str]:
    """Terms of which a line must have one to reach the similarity ``least``.

    A line can't be more similar to a template than the part of the template's vector that
    lies on their common terms is long.  So the most frequent terms can be left out as long
    as they make up less than ``least`` of every template.
    """
    left_out: set[str] = set()
    for term in sorted(rarity, key=lambda x: (rarity[x], len(x), x)):
        trial = left_out | {term}
        if all(math.hypot(*(w for x, w in v.items() if x in trial), 0.0) < least for _, v in vectors):
            left_out = trial
    return sorted(set(rarity) - left_out)


def _weighted(words: Column, rarity: Column, unseen: float) -> Column:
    """TF-IDF weights of the distinct words.  Words that no template has count as never seen."""
    return F.transform(F.array_distinct(words), lambda x: F.struct(x.alias("term"), (
        (F.size(words) - F.size(F.array_remove(words, x))) * F.coalesce(F.element_at(rarity, x), F.lit(unseen))).alias("weight")))


def _similarity(weighted: Column, vector: Column) -> Column:
    """Cosine of weighted words and a template's vector of length 1."""
    sums = F.aggregate(
        weighted, F.struct(F.lit(0.0).alias("product"), F.lit(0.0).alias("squares")),
        lambda a, x: F.struct((a["product"] + x["weight"] * F.coalesce(F.element_at(vector, x["term"]), F.lit(0.0))).alias("product"),
                              (a["squares"] + x["weight"] * x["weight"]).alias("squares")),
        lambda a: a["product"] / F.sqrt(F.greatest(a["squares"], F.lit(1e-9))))
    return F.round(sums, 6)


def _best_notice(notices: list[tuple[str, list[str]]], vectors: list[tuple[str, dict[str, float]]], needed: list[str],
                 rarity: dict[str, float], unseen: float) -> Column:
    """The notice most similar to a run of as many words, as (similarity, size, licence); of
    equal ones the longest.  Only runs around the ``marks``, places of needed words, can be."""
    words, marks, rarities = F.col("words"), F.col("marks"), _constant(rarity, "map<string, double>")
    templates = _constant([
        {"licence": name, "size": len(own), "telling": sorted(set(own) & set(TELLING)), "needed": sorted(set(own) & set(needed)),
         "unless": RULED_OUT_BY.get(name, ""), "vector": vector} for (name, own), (_, vector) in zip(notices, vectors)],
        "array<struct<licence: string, size: int, telling: array<string>, needed: array<string>, unless: string, vector: map<string, double>>>")
    telling = _constant(TELLING, "array<string>")

    def compare(notice: Column) -> Column:
        own_marks = F.filter(marks, lambda i: F.array_contains(notice["needed"], F.get(words, i)))
        last = F.greatest(F.size(words) - notice["size"], F.lit(0))
        starts = F.array_distinct(F.flatten(F.transform(own_marks, lambda i: F.sequence(
            F.least(F.greatest(i - notice["size"] + 1, F.lit(0)), last), F.least(i, last)))))
        runs = F.transform(starts, lambda i: F.slice(words, i + 1, notice["size"]))
        alike = F.filter(runs, lambda run: F.array_sort(F.array_intersect(run, telling)) == notice["telling"])
        best = F.array_max(F.transform(alike, lambda run: _similarity(_weighted(run, rarities, unseen), notice["vector"])))
        return F.struct(F.when(~F.array_contains(words, notice["unless"]), best).alias("similarity"), notice["size"].alias("size"),
                        notice["licence"].alias("licence"))
    return F.array_max(F.transform(templates, compare))


def _best_text(vectors: dict[str, dict[str, float]], rarity: dict[str, float], unseen: float) -> Column:
    """The licence whose full text is most similar to the whole file, as (similarity, size, licence)."""
    words = F.col("words")
    whole = F.array_join(words, " ")

    templates = _constant([
        {"licence": name, "phrase": phrase, "unless": RULED_OUT_BY.get(name, ""), "vector": vectors[text]}
        for name, (text, phrase) in FULL_TEXTS.items()],
        "array<struct<licence: string, phrase: string, unless: string, vector: map<string, double>>>")

    def compare(own: Column) -> Column:
        return F.array_max(F.transform(templates, lambda x: F.struct(
            F.when(F.contains(whole, x["phrase"]) & ~F.array_contains(words, x["unless"]), _similarity(own, x["vector"])).alias("similarity"),
            F.size(words).alias("size"), x["licence"].alias("licence"))))
    return _bound(_weighted(words, _constant(rarity, "map<string, double>"), unseen), compare)


def own_licences(files: DataFrame, templates: dict[str, tuple[str, ...]], min_similarity: float) -> DataFrame:
    """Add ``own``, the (similarity, licence) of the file itself, or null; drop the text."""
    notices = _template_terms(files, [(name, x) for name, own in templates.items() for x in (*own, f"SPDX-License-Identifier: {name}")])
    folder = Path(__file__).with_name("licence_texts")
    texts = _template_terms(files, [(name, (folder / f"{name}.txt").read_text("utf-8")) for name in sorted({x for x, _ in FULL_TEXTS.values()})])
    rarity, unseen = _rarities(files, sorted({x for _, words in notices + texts for x in words}))
    in_notices = {x: rarity[x] for x in sorted({x for _, words in notices for x in words})}
    vectors = _vectors(notices, rarity)
    needed = _needed_terms(vectors, in_notices, min_similarity)

    is_licence = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.lit(False))
    likely = reduce(or_, (F.contains(F.lower("text"), F.lit(x)) for x in needed))
    marks = F.array_compact(F.transform(terms(F.col("text")), lambda x, i: F.when(x.isin(needed), i)))
    split = stored(files.select("doc_id", "path", is_licence.alias("is_licence"), F.when(likely | is_licence, terms(F.col("text"))).alias("words"),
                                F.when(likely, marks).alias("marks")), "licence_words")
    notice = F.when(F.size("marks") > 0, _best_notice(notices, vectors, needed, in_notices, unseen))
    text = F.when(F.col("is_licence"), _best_text(dict(_vectors(texts, rarity)), rarity, unseen))
    found = F.coalesce(*(_bound(x, lambda best: F.when(best["similarity"] >= min_similarity, F.struct(best["similarity"], best["licence"])))
                         for x in (text, notice)))
    unknown = F.when(F.col("is_licence"), F.struct(F.lit(None).cast("double").alias("similarity"), F.lit(UNKNOWN).alias("licence")))
    return split.select("doc_id", "path", F.coalesce(found, unknown).alias("own"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def _nearest_licences(files: DataFrame) -> DataFrame:
    """For each directory: the nearest one at or above it with a licence file, and its licence."""
    name = F.element_at(F.split("path", "/"), -1)
    licensed = (files.where(F.col("own").isNotNull() & name.rlike(LICENCE_FILE)).groupBy(F.col("directory").alias("above"))
                .agg(F.max("own").alias("licence")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return (files.select("directory").where("directory is not null").distinct()
            .select("directory", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
            .groupBy("directory").agg(F.max_by(F.struct("above", "licence"), F.length("above")).alias("nearest")))


def scan_licences(files: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """For each file (doc_id, path, text): licence, similarity and ``inherited_from``, the
    directory whose licence file it follows, null if the licence is the file's own.

    ``path`` has directories divided by slashes; the top directory is the empty text.  If
    several notices or licence files disagree, the most similar one counts.  Licence files
    that aren't recognised have the licence ``UNKNOWN``.  Other null and empty texts have no licence of their own, files without path inherit none, and files that
    end up without any have nulls.  Repeated rows each give a row; other columns are left
    out.
    """
    found = stored(own_licences(files, templates, min_similarity).withColumn("directory", _directory(F.col("path"))), "licences")
    placed = found.where("directory IS NOT NULL").join(_nearest_licences(found), "directory", "left")
    # Files without path stay out of the join, which would put them all in one task.
    loose = found.where("directory IS NULL").withColumn("nearest", F.lit(None).cast(placed.schema["nearest"].dataType))
    licence = F.coalesce("own", "nearest.licence")
    return (placed.unionByName(loose)
            .select("doc_id", "path", licence["licence"].alias("licence"), licence["similarity"].alias("similarity"),
                    F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's own licence; without a directory it can't inherit any."""
    documents = read_documents(spark, tables_dir)
    return scan_licences(documents.select("doc_id", F.lit(None).cast("string").alias("path"), "text"))


def page_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page's licence: its own, or that of the nearest licence file above it on its site.

    The path of a page is the host and path of its URL.
    """
    host_and_path = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^?#]+)", 1)
    path = F.nullif(F.regexp_replace(host_and_path, "^[^/]+$", "$0/"), F.lit(""))
    pages = read_documents(spark, tables_dir, "pages")
    files = pages.select(F.col("page_id").alias("doc_id"), path.alias("path"), F.regexp_replace("html", "<[^>]*>", " ").alias("text"))
    return scan_licences(files).withColumnRenamed("doc_id", "page_id")


def corpus_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of all documents (doc_id) and all web pages (page_id)."""
    return document_licences(spark, tables_dir).unionByName(page_licences(spark, tables_dir), allowMissingColumns=True)
