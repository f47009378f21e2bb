"""Checks and repairs of delivered rows, on hand-made cases."""

import datetime as dt

import pytest

from litterscope.operators import delivery

FIX = "id long, id_ref_campaign_fk string, the_geom struct<x:double,y:double>, lat double, lon double, time timestamp_ntz"
SIGHTING = "id long, id_ref_campaign_fk string, the_geom struct<x:double,y:double>, time timestamp_ntz"
NOON = dt.datetime(2024, 6, 1, 12)


def after(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def test_unusable_rows_are_named_with_every_reason(spark):
    campaign = spark.createDataFrame([("a",)], "id string")
    square = [[[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]]]
    country = spark.createDataFrame([("X", square)], "code string, the_geom array<array<array<struct<x:double,y:double>>>>")
    fixes = [
        (1, "a", (5.0, 5.0), None, None, NOON), (1, "a", (5.0, 5.0), None, None, NOON), (2, "A", (5.0, 5.0), None, None, None),
        (3, None, None, 48.0, None, NOON), (4, "a", (50.0, 5.0), None, None, NOON), (5, "a", None, 48.0, 2.0, NOON),
    ]
    got = {r.id: set(r.reasons) for r in delivery.checked_fixes(spark.createDataFrame(fixes, FIX), campaign, country).collect()}
    assert got == {1: set(), 2: {"no_campaign", "no_time"}, 3: {"no_campaign", "no_position"}, 4: {"outside"}, 5: {"outside"}}
    trash = spark.createDataFrame([(1, "a", None, NOON), (2, "b", (20.0, 20.0), NOON), (3, "a", (1.0, 1.0), None)], SIGHTING)
    rows = delivery.checked_sightings(trash, campaign, country).collect()
    assert {r.id: set(r.reasons) for r in rows} == {1: set(), 2: {"no_campaign", "outside"}, 3: {"no_time"}}


def test_positions_lie_between_the_fixes_around_their_time(spark):
    """Fixes hours apart, of equal time, without a position, and moments outside the survey."""
    fixes = [
        (2, "a", (0.0, 0.0), None, None, NOON), (1, "a", (10.0, 0.0), None, None, NOON), (3, "a", (30.0, 40.0), None, None, after(40_000)),
        (4, "a", None, None, None, after(20_000)), (5, "a", (99.0, 99.0), None, None, None), (6, "a", (30.0, 50.0), None, None, after(40_010)),
        (7, "b", (1.0, 1.0), None, None, NOON),
    ]
    lost = {
        1: ("a", NOON, (10, 0, 0)), 2: ("a", after(10_000), (15, 10, 40_000)), 3: ("a", after(40_005), (30, 45, 10)), 4: ("a", after(40_010), (30, 50, 0)),
        5: ("a", after(-1), None), 6: ("a", after(40_011), None), 7: ("a", None, None), 8: (None, NOON, None), 9: ("c", NOON, None), 10: ("b", after(1), None),
    }
    rows = [(i, campaign, None, at) for i, (campaign, at, _) in lost.items()] + [(11, "a", (3.0, 4.0), NOON)]
    trash = spark.createDataFrame(rows + rows[:3], SIGHTING)
    found = delivery.positions_by_time(trash, spark.createDataFrame(fixes, FIX))
    got = {r.id: None if r.gap_s is None else (r.x, r.y, r.gap_s) for r in found.collect()}
    assert got == {i: place and pytest.approx(place) for i, (_, _, place) in lost.items()}
    filled = {r.id: (r.the_geom, r.derived) for r in delivery.with_derived_positions(trash, found).collect()}
    assert len(filled) == 11 and filled[11] == ((3.0, 4.0), False) and filled[5] == (None, False)
    assert filled[2][1] and filled[2][0].x == pytest.approx(15)
