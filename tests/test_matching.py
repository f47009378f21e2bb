"""One small survey followed from fixes to map features; expected values are worked out by hand.

River 1 runs along y = 0 in two segments, river 2 along y = 1000 in one.
Campaign ``a`` travels beside river 1 and strays once to river 2.
"""

import datetime as dt
import json
import math

import pytest

from litterscope import schemas
from litterscope.operators import features, matching, metrics, named_river

START = dt.datetime(2025, 5, 1, 8)


def line(*points):
    return [[(float(x), float(y)) for x, y in points]]


@pytest.fixture(scope="module")
def survey(spark):
    rivers = [(1, "r1", "Ardre", 2, line((0, 0), (1000, 0), (2000, 0))), (2, "r2", None, None, line((0, 1000), (2000, 1000)))]
    segments = [
        (10, "s10", 1, 3, line((0, 0), (1000, 0))),
        (11, "s11", 1, 3, line((1000, 0), (2000, 0))),
        (20, "s20", 2, None, line((0, 1000), (2000, 1000))),
    ]
    # The last fix is exactly 500 m from both rivers, and so too far to snap.
    places = [(300, 10), (700, 10), (1100, 10), (700, 900), (1500, 500)]
    fixes = [(i, "a", START + dt.timedelta(minutes=i), float(x), float(y)) for i, (x, y) in enumerate(places)]
    sightings = [(1, "a", (500.0, 30.0), 1), (2, "a", None, 9), (3, "a", (1900.0, 990.0), 1), (3, "a", (1900.0, 990.0), 1), (4, "unknown", (5.0, 5.0), 1)]
    t = {
        "river": spark.createDataFrame(rivers, schemas.RIVER),
        "segment": spark.createDataFrame(segments, schemas.SEGMENT),
        "fixes": spark.createDataFrame(fixes, "id long, id_ref_campaign_fk string, time timestamp_ntz, x double, y double"),
        "trash": spark.createDataFrame([(i, c, p, None, k, None, None, START, START) for i, c, p, k in sightings], schemas.TRASH),
        "trash_type": spark.createDataFrame([(1, "bottle")], schemas.TRASH_TYPE),
        "campaign": spark.createDataFrame([("a", None, True, None, "v", None, START, None, None, None, None)], schemas.CAMPAIGN),
        "volunteer": spark.createDataFrame([("v", " Zoé", START)], schemas.VOLUNTEER),
    }
    t["nearest"] = matching.nearest_segment_any_river(t["fixes"], t["segment"])
    t["chosen"] = matching.dominant_river(t["fixes"], t["nearest"])
    t["snapped"] = matching.snap_fixes(t["fixes"], t["chosen"], t["segment"]).cache()
    lines = matching.campaign_river_tracks(t["snapped"])
    t["links"] = matching.assign_trash(t["trash"], lines, t["segment"]).cache()
    t["campaign_river"] = matching.campaign_river_metrics(lines, t["links"]).cache()
    t["rivers"] = metrics.river_metrics(t["river"], t["snapped"], t["campaign_river"], t["links"]).cache()
    t["segments"] = metrics.segment_metrics(t["segment"], t["snapped"], t["links"], t["rivers"]).cache()
    t["by_type"] = features.trash_by_type(t["links"], t["trash"], t["trash_type"]).cache()
    return t


def test_campaign_goes_to_the_river_of_most_fixes(survey):
    assert [tuple(r) for r in survey["chosen"].collect()] == [("a", 1, 4, 5)]


def test_fixes_snap_within_the_limit_only(survey):
    got = {(r.id_ref_trajectory_point_fk, r.id_ref_segment_fk, r.x, r.y) for r in survey["snapped"].collect()}
    assert got == {(0, 10, 300.0, 0.0), (1, 10, 700.0, 0.0), (2, 11, 1100.0, 0.0)}


def test_sightings_follow_their_campaign_at_any_distance(survey):
    assert {(r.id_ref_trash_fk, r.id_ref_segment_fk) for r in survey["links"].collect()} == {(1, 10), (2, 10), (3, 11)}


def test_campaign_track_and_density(survey):
    row = survey["campaign_river"].first()
    assert [tuple(p) for p in row.the_geom[0]] == [(300.0, 0.0), (1100.0, 0.0)]
    assert (row.distance, row.trash_count) == (800.0, 3) and math.isclose(row.trash_per_km, 3.75)


def test_river_and_segment_metrics(survey):
    rivers = {r.id: tuple(r)[3:] for r in survey["rivers"].collect()}
    assert rivers == {1: (pytest.approx(1200), 1, 3, pytest.approx(2.5)), 2: (None, None, None, None)}
    segments = {r.id: tuple(r)[4:8] for r in survey["segments"].collect()}
    assert segments == {
        10: (pytest.approx(800), 1, 2, pytest.approx(2.5)),
        11: (pytest.approx(300), 1, 1, pytest.approx(1 / 0.3)),
        20: (None, None, None, None),
    }
    of_river = {r.id: (r.count_trash_river, r.nb_campaign_river) for r in survey["segments"].collect()}
    assert of_river == {10: (3, 1), 11: (3, 1), 20: (None, None)}


def test_map_features(survey):
    t = survey
    segments = {r.id: json.loads(r.feature) for r in features.segment_features(t["segment"], t["segments"], t["rivers"], t["river"], t["by_type"]).collect()}
    own = segments[10]["properties"]
    assert own["trashes_by_type"] == [{"bottle": 1}, {"no_type": 1}]
    assert own["river"]["trashes_by_type"] == [{"bottle": 2}, {"no_type": 1}] and own["river"]["name"] == "Ardre"
    assert segments[20]["properties"] == {"id": 20, "code": "s20", "river": {"id": 2, "code": "r2"}}
    assert segments[10]["geometry"]["type"] == "MultiLineString" and len(segments[10]["geometry"]["coordinates"][0]) == 2

    rivers = {r.id: json.loads(r.feature)["properties"] for r in features.river_features(t["river"], t["rivers"], t["by_type"]).collect()}
    assert rivers[2] == {"id": 2, "code": "r2"} and rivers[1]["nb_campaign"] == 1

    args = t["campaign"], t["volunteer"], t["river"]
    sightings = {r.trash_id: json.loads(r.feature) for r in features.trash_features(t["links"], t["trash"], t["trash_type"], *args).collect()}
    assert sightings[2]["geometry"] is None and "type_name" not in sightings[2]["properties"]
    assert sightings[1]["properties"]["firstname"] == " Zoé" and sightings[1]["properties"]["time"] == "2025-05-01T08:00:00.000000"

    campaign = json.loads(features.campaign_features(t["campaign_river"], *args, t["by_type"]).first().feature)
    assert campaign["geometry"]["type"] == "LineString" and campaign["properties"]["trash_count"] == 3
    assert campaign["properties"]["isaidriven"] is True and campaign["properties"]["river_code"] == "r1"


def test_named_rivers_take_every_point(spark, survey):
    points = survey["fixes"].selectExpr("id", "x AS px", "y AS py")
    found = named_river.project_on_named_river(points, survey["river"])
    assert {(r.id, r.river_name, r.distance) for r in found.collect()} == {(0, "Ardre", 10.0), (1, "Ardre", 10.0), (2, "Ardre", 10.0), (3, "Ardre", 900.0), (4, "Ardre", 500.0)}
    tracks = named_river.named_tracks(found.join(survey["fixes"].select("id", "id_ref_campaign_fk", "time"), "id"))
    row = tracks.first()
    # From 300 to 700 and 1100, back to 700, then on to 1500.
    assert (row.n_points, row.distance) == (5, 2000.0)
    sightings = spark.createDataFrame([(1, "Ardre"), (2, "Ardre")], "id long, river_name string")
    figures = named_river.named_river_metrics(tracks, sightings, survey["river"]).first()
    assert figures.count_trash == 2 and math.isclose(figures.distance_monitored, 1200.02, abs_tol=1e-6)
