"""Stamping keeps every key but ts exactly, over many generated JSON objects."""

import json
import random

from shopscope.operators import logs as L
from tests.rows import app_logs

TEXTS = ["", "a", "é", "😀", "手机", "“q”", "\\", "\n", "x" * 300, "\u0000"]


def _value(rng: random.Random, depth: int):
    kind = rng.randrange(8 if depth < 3 else 5)
    if kind == 0:
        return None
    if kind == 1:
        return rng.choice([True, False])
    if kind == 2:
        return rng.choice([0, -1, 7, 2**53 + 1, 12345678901234567890123, -(10**38 + 7), 3**200])
    if kind == 3:
        return rng.choice([1.5, -0.25, 1e-7, 3.14159, 1e300])
    if kind == 4:
        return rng.choice(TEXTS)
    if kind == 5:
        return [_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return {f"k{i}": _value(rng, depth + 1) for i in range(rng.randrange(4))}


def test_stamped_objects_equal_the_sent_ones_but_ts(spark):
    rng = random.Random(11)
    objects = []
    for _ in range(300):
        obj = {f"f{i}": _value(rng, 0) for i in range(rng.randrange(6))}
        if rng.random() < 0.5:
            obj["ts"] = _value(rng, 2)
        objects.append(obj)
    rows = [(i, "2024-03-01 00:00:00.000999", json.dumps(o, ensure_ascii=rng.random() < 0.5))
            for i, o in enumerate(objects)]
    stamped = {r["log_seq"]: json.loads(r["stamped"]) for r in L.stamp_logs(app_logs(spark, rows)).collect()}
    assert len(stamped) == len(objects)
    for i, sent in enumerate(objects):
        got = stamped[i]
        assert got.pop("ts") == 1709251200000
        sent.pop("ts", None)
        assert got == sent
