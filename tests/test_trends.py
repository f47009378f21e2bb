import datetime as dt
import math
import random
from litterscope.operators.coverage import monitored_area

LINE = "array<array<struct<x:double,y:double>>>"


def test_monitored_area_is_dissolved(spark):
    tracks = [(1, [[(0.0, 0.0)]]), (2, [[(0.0, 0.0), (1000.0, 0.0)]]), (2, [[(0.0, 0.0), (1000.0, 0.0)]]), (2, [[(500.0, 0.0), (1000.0, 0.0)]])]
    got = {r.k: r for r in monitored_area(spark.createDataFrame(tracks, f"k long, the_geom {LINE}"), "k", 200.0).collect()}
    disc = math.pi * 200**2
    assert math.isclose(got[1].area_m2, disc, rel_tol=2e-3) and math.isclose(got[2].area_m2, disc + 400_000, rel_tol=1e-3)

    assert [len(got[k].the_geom_monitored) for k in (1, 2)] == [1, 1] and len(got[2].the_geom_monitored[0]) == 1

    def inside(x, y):
        ring = got[2].the_geom_monitored[0][0]
        return sum((a.y > y) != (b.y > y) and a.x > x for a, b in zip(ring, ring[1:])) % 2

    assert [inside(500, 190), inside(-140, 130), inside(1195, 2)] == [1, 1, 1]
    assert [inside(500, 211), inside(-160, 150), inside(1211, 2)] == [0, 0, 0]
