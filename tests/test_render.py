"""Export rendering of doubles must read like Python's repr."""

import random
import struct

from pyspark.sql import functions as F

from statefold.functions.render import double_text, render_doubles


def test_doubles_render_like_python(spark):
    rng = random.Random(7)
    values = [4.0, 37.4873934, -82.8090559, 0.0001, 0.00012345, 1e-5, 1e7, 12345678.9, 1e16, 1e22, -0.0, 0.0, 0.1]
    values += [rng.uniform(-180, 180) for _ in range(500)] + [10 ** rng.uniform(-10, 15) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def test_staged_render_and_missing(spark):
    df = spark.createDataFrame([(1, 4.5, None), (2, None, 1e-7)], "id int, a double, b double")
    out = render_doubles(df, ["a", "b"]).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, "4.5", "N/A"), (2, "N/A", "1e-07")]


def test_random_bit_patterns_mostly_exact(spark):
    rng = random.Random(3)
    values = [struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0] for _ in range(400)]
    values = [v for v in values if v == v and abs(v) != float("inf") and abs(v) > 1e-300]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    exact = sum(g == repr(v) for g, v in zip(got, values))
    # Every rendered text must read back to the same double, and nearly all are the shortest.
    assert all(float(g) == v for g, v in zip(got, values))
    assert exact >= 0.97 * len(values)
