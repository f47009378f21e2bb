"""Hotspots and map tiles against plain comparisons of all rows."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from litterscope.functions.geometry import lambert_forward
from litterscope.operators.hotspots import hotspots, map_tiles
from pyspark.sql import functions as F

SIGHTING = "id long, id_ref_campaign_fk string, the_geom struct<x:double,y:double>, id_ref_trash_type_fk long, time timestamp_ntz"


def gathered(rows, radius, least):
    """Members of each hotspot by its lowest dense id, by comparing every pair."""
    at = {r[0]: r[2] for r in rows if r[2]}
    near = {a: [b for b in at if math.dist(at[a], at[b]) <= radius] for a in at}
    dense = {a for a in at if len(near[a]) >= least}
    head = {}
    for a in sorted(dense):
        todo = [a]
        while todo:
            b = todo.pop()
            if b not in head:
                head[b] = a
                todo += [c for c in near[b] if c in dense]
    groups = defaultdict(set)
    for a in at:
        close = [(math.dist(at[a], at[b]), b) for b in near[a] if b in dense]
        if close:
            groups[head[a if a in dense else min(close)[1]]].add(a)
    return groups


def test_hotspots_equal_comparison_of_all_pairs(spark):
    """Crowds, chains, lone sightings, copies, missing positions, and steps of exactly the radius."""
    rng = random.Random(4)
    places = [(rng.gauss(cx, s), rng.gauss(cy, s)) for cx, cy, s, n in ((0, 0, 30, 80), (260, 40, 60, 40), (-900, -500, 150, 60), (700, 900, 400, 60)) for _ in range(n)]
    places += [(5000.0 + 100 * i, -300.0) for i in range(12) for _ in range(2)] + [(9000.0, 0.0)] * 5 + [None] * 3
    rng.shuffle(places)
    day = dt.datetime(2024, 5, 1)
    rows = [(i, rng.choice(["a", "b", None]), p, rng.choice([1, 2, None]), day + dt.timedelta(hours=i) if i % 7 else None) for i, p in enumerate(places)]
    got = {r.hotspot_id: r for r in hotspots(spark.createDataFrame(rows + rows[:40], SIGHTING)).collect()}
    wanted = gathered(rows, 100, 5)
    assert {h: r.n_sightings for h, r in got.items()} == {h: len(ids) for h, ids in wanted.items()} and len(got) > 3
    for h, ids in wanted.items():
        own = [r for r in rows if r[0] in ids]
        times = [r[4] for r in own if r[4]]
        assert (got[h].n_campaigns, got[h].first_seen, got[h].last_seen) == (len({r[1] for r in own} - {None}), min(times), max(times))
        assert (got[h].x, got[h].y) == pytest.approx([sum(r[2][k] for r in own) / len(own) for k in (0, 1)])


def test_no_sightings_no_hotspots(spark):
    assert hotspots(spark.createDataFrame([], SIGHTING)).count() == 0


def test_tiles_count_surveys_and_litter(spark):
    """Tiles of known places; each tile's litter is that of the four tiles below it."""
    towns = [(1, "a", 2.35, 48.85, 7), (2, "a", 2.35, 48.85, 7), (3, None, 2.36, 48.86, 9), (4, "b", -1.55, 47.21, None), (4, "b", -1.55, 47.21, None), (5, "b", 5.37, 43.3, 9)]
    placed = spark.createDataFrame(towns, "id long, id_ref_campaign_fk string, lon double, lat double, id_ref_trash_type_fk long")
    x, y = lambert_forward(F.col("lon"), F.col("lat"))
    trash = placed.withColumn("the_geom", F.struct(x.alias("x"), y.alias("y"))).drop("lon", "lat")
    fixes = placed.where("id <> 5").withColumn("the_geom", F.lit(None).cast("struct<x:double,y:double>"))
    got = {(r.zoom, r.tile_x, r.tile_y): (r.n_surveys, r.n_sightings, r.top_type_id) for r in map_tiles(fixes, trash).collect()}
    surveys, types = defaultdict(set), defaultdict(Counter)
    for _, campaign, lon, lat, kind in {t[0]: t for t in towns}.values():
        for zoom in range(4, 15):
            n = 2**zoom
            tile = (zoom, math.floor(n * (lon + 180) / 360), math.floor(n * (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2))
            types[tile][kind] += 1
            if campaign and lat != 43.3:
                surveys[tile].add(campaign)
    top = {t: min(((-n, k) for k, n in kinds.items() if k), default=(0, None))[1] for t, kinds in types.items()}
    assert got == {t: (len(surveys[t]), kinds.total(), top[t]) for t, kinds in types.items()}
