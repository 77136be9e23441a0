"""Text expressions against plain-Python versions over many generated strings."""

import random

from pyspark.sql import functions as F

from shopscope.functions.text import mask_phone, snake_to_camel

ALPHABET = "abcXYZ_019 -+é😀手机"


def _strings(seed: int, n: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def _py_camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def test_mask_and_camel_match_python(spark):
    values = _strings(7)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "s string")
    got = df.select("s", mask_phone(F.col("s")).alias("m"), snake_to_camel(F.col("s")).alias("c")).collect()
    for r in got:
        if r["s"] is None:
            assert r["m"] is None
            continue
        assert r["m"] == r["s"][:4] + "*******"
        assert r["c"] == _py_camel(r["s"])
