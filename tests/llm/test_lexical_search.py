"""Ranked search against its SQL, on small documents made up for the test."""

import duckdb

from shopscope.llm import lexical_search as S


def _expected(docs, items):
    con = duckdb.connect()
    for name, rows, columns in (("documents", docs, "doc_id BIGINT, text VARCHAR"), ("benchmark", items, "item_id VARCHAR, text VARCHAR")):
        con.execute(f"CREATE TABLE {name} ({columns})")
        con.executemany(f"INSERT INTO {name} VALUES (?, ?)", rows)
    return sorted(con.execute(S.BENCHMARK_SEARCH_SQL).fetchall())


DOCS = ([(i, f"Wort{i % 7} the the {'x ' * (i % 5)}café-{i % 3} \n") for i in range(60)]
        + [(100, None), (101, ""), (102, "... !"), (103, "long " * 30_000 + "CAFÉ café"), (104, "wort1 the"), (105, "wort1 the")])
ITEMS = [("a", "The wort1, WORT1 café"), ("b", "nothing known"), ("c", None), ("d", "long x"), ("e", "the " * 40)]


def test_equals_sql_also_in_parts(spark, monkeypatch):
    documents = spark.createDataFrame([(d, t, "x") for d, t in DOCS], "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame(ITEMS + ITEMS[:1], "item_id string, text string")
    for part_items in (S.PART_ITEMS, 2):
        monkeypatch.setattr(S, "PART_ITEMS", part_items)
        assert sorted(map(tuple, S.search(documents, items).collect())) == _expected(DOCS, ITEMS)


def test_empty_tables_and_documents_without_id(spark):
    documents = spark.createDataFrame([(None, "a b"), (1, "a c"), (2, "d e f")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "b"), ("j", "a"), (None, "c")], "item_id string, text string")
    assert sorted((r.item_id or "", r["rank"], r.doc_id) for r in S.search(documents, items).collect()) == [("", 1, 1), ("j", 1, 1)]
    assert S.search(documents.limit(0), items).count() == 0 == S.search(documents, items.limit(0)).count()


def test_matches_sql_on_the_corpus(spark, data_dir):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/sf0.001/{name}.parquet'")
    found = S.benchmark_search(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(S.BENCHMARK_SEARCH_SQL).fetchall())
