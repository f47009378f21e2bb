import math
import random

from pyspark.sql import functions as F

from litterscope.functions.geometry import lambert_forward, lambert_inverse, line_length, strictly_contains


def test_projection_origin_and_round_trip(spark):
    rnd = random.Random(1)
    rows = [(3.0, 46.5)] + [(rnd.uniform(-5, 9), rnd.uniform(41, 51.5)) for _ in range(200)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    x, y = lambert_forward(F.col("lon"), F.col("lat"))
    df = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon2, lat2 = lambert_inverse(F.col("x"), F.col("y"))
    out = df.select("lon", "lat", "x", "y", lon2.alias("lon2"), lat2.alias("lat2")).collect()
    assert math.isclose(out[0].x, 700000.0, abs_tol=1e-6) and math.isclose(out[0].y, 6600000.0, abs_tol=1e-6)
    for r in out:
        assert abs(r.lon - r.lon2) < 1e-9 and abs(r.lat - r.lat2) < 1e-9


def test_line_length_parts_and_degenerate(spark):
    line = [[(0.0, 0.0), (3.0, 4.0), (3.0, 4.0)], [(10.0, 10.0)], [(0.0, 0.0), (0.0, 2.0)]]
    df = spark.createDataFrame([(line,)], "g array<array<struct<x:double,y:double>>>")
    assert df.select(line_length(F.col("g"))).first()[0] == 7.0


def test_strict_containment_excludes_boundary_and_holes(spark):
    shell = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]
    hole = [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]
    poly = [[shell, hole]]
    pts = [(1.0, 1.0, True), (5.0, 5.0, False), (0.0, 5.0, False), (10.0, 10.0, False), (4.0, 5.0, False), (11.0, 5.0, False), (3.0, 9.9, True)]
    df = spark.createDataFrame(
        [(poly, x, y, want) for x, y, want in pts],
        "g array<array<array<struct<x:double,y:double>>>>, px double, py double, want boolean",
    )
    got = df.select("want", strictly_contains("g", "px", "py").alias("got")).collect()
    assert all(r.want == r.got for r in got)
