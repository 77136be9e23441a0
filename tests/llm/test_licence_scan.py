"""Licences of small made-up file trees."""

from pathlib import Path

from shopscope.llm import licence_scan
from shopscope.llm.licence_scan import corpus_licences, document_licences, scan_licences

MIT, GPL, APACHE = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.", \
    "Licensed under the Apache License, Version 2.0"


def test_own_and_inherited_licences(spark):
    rows = [
        (1, "LICENSE", f"some words\n{APACHE}\nmore words", "Apache-2.0", None),
        (2, "main.c", "int main()", "Apache-2.0", ""),
        (3, "lib/copying.txt", GPL.upper(), "GPL-3.0", None),
        (4, "lib/deep/er/x.py", "the license of this version is public", "GPL-3.0", "lib"),
        (5, "lib/deep/own.py", f"# {MIT}\ncode " + "x " * 50000, "MIT", None),  # no licence file: not inherited
        (6, "libx/y", None, "Apache-2.0", ""),
        (7, None, "", None, None),
        (8, None, MIT, "MIT", None),
        (6, "libx/y", None, "Apache-2.0", ""),
    ]
    files = spark.createDataFrame([(*r[:3], "clash") for r in rows], "doc_id long, path string, text string, licence string").repartition(3)
    found = sorted(((r.doc_id, r.path, r.licence, r.inherited_from) for r in scan_licences(files).collect()), key=str)
    assert found == sorted(((r[0], r[1], r[3], r[4]) for r in rows), key=str)
    assert scan_licences(files.limit(0)).collect() == []


def test_notices_across_lines_versions_and_whole_texts(spark):
    header = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version %s of the License, or
 * (at your option) any later version."""
    texts = {p.stem: p.read_text("utf-8") for p in Path(licence_scan.__file__).with_name("licence_texts").glob("*.txt")}
    notices = [
        (header % 3, "GPL-3.0"), (header % 2, "GPL-2.0"), (header.replace("GNU", "GNU Lesser") % 3, "LGPL-3.0"),
        (header.replace("GNU", "GNU Affero") % 3, "AGPL-3.0"), ("MIT License", "MIT"), ("# SPDX-License-Identifier: MIT", "MIT"),
        ("SPDX-License-Identifier: Zlib", None), ("This code, made by many people over the years, is licensed under the Apache License, Version 2.0, as is the rest", "Apache-2.0"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Licensed under CC BY 3.0.", None), *((text, name) for name, text in texts.items())]
    rows = [(i, None, text, licence) for i, (text, licence) in enumerate(notices)]
    rows += [(100 + i, f"{name}/LICENSE", text, name) for i, (name, text) in enumerate(texts.items())]
    rows.append((200, "by/LICENSE", texts["CC-BY-SA-4.0"].replace("-ShareAlike", ""), "CC-BY-4.0"))
    files = spark.createDataFrame([r[:3] for r in rows], "doc_id long, path string, text string")
    found = {r.doc_id: r.licence for r in scan_licences(files).collect()}
    assert {i: (found[i], licence) for i, _, _, licence in rows if found[i] != licence} == {}


def test_an_unrecognised_licence_file_hides_those_above(spark):
    rows = [(1, "LICENSE", MIT), (2, "vendor/x/LICENSE", "All rights reserved."), (3, "vendor/x/a.c", "code"), (4, "vendor/b.c", "code")]
    found = {r.doc_id: (r.licence, r.inherited_from) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", None), 2: ("unknown", None), 3: ("unknown", "vendor/x"), 4: ("MIT", "")}


def test_a_document_has_only_its_own_licence(spark, scratch):
    rows = [(i, MIT if i % 2 else "plain words", "web", "en") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.licence for r in document_licences(spark, scratch).collect()}
    assert found == {i: "MIT" if i % 2 else None for i in range(400)}


def test_pages_follow_the_licence_files_of_their_site(spark, scratch):
    site = "https://code.example.org"  # made up, as are all pages here
    pages = [
        (1, f"{site}/license.html?x=/a", f"<html><p>{APACHE.replace('Apache', '<b>Apache</b>')}</p></html>", "Apache-2.0", None),
        (2, site, "<p>home", "Apache-2.0", "code.example.org"), (3, f"{site}/lib/a/#top", None, "GPL-3.0", "code.example.org/lib"),
        (4, f"http{site[5:]}/lib/LICENSE", GPL, "GPL-3.0", None), (5, f"{site}/lib/a/b?c=d", "", "GPL-3.0", "code.example.org/lib"),
        (6, "https://other.example.org/lib/a", "<p>words", None, None), (7, None, f"<i>{MIT}</i>", "MIT", None), (8, f"{site}/lib/c", MIT, "MIT", None)]
    spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame([(1, MIT), (2, "words")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {(r.doc_id, r.page_id): (r.licence, r.inherited_from) for r in corpus_licences(spark, scratch).collect()}
    assert found == {(1, None): ("MIT", None), (2, None): (None, None)} | {(None, p[0]): p[3:] for p in pages}
