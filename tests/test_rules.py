"""Rules of the ledger, named rivers, camera thresholds and map changes on hand-made rows."""

import pytest

from litterscope.operators import campaigns, named_river
from litterscope.plans import refresh
from litterscope.plans.feature_changes import feature_changes, same_json
from litterscope.plans.store import PublishedStore

LINE = "array<array<struct<x:double,y:double>>>"


def test_only_the_batch_is_marked_and_a_reset_clears_all(spark, tmp_path):
    flags = spark.createDataFrame([("a", None), ("b", None), ("c", False)], "id string, has_been_computed boolean")
    ledger = refresh.enrol(flags, refresh.empty_ledger(spark))
    assert {r.campaign_id for r in refresh.pending(ledger).collect()} == {"a", "b"}
    ledger, marked = refresh.mark_computed(ledger, flags, refresh.pending(ledger).where("campaign_id = 'a'"))
    assert {r.id: r.has_been_computed for r in marked.collect()} == {"a": True, "b": None, "c": False}
    assert [r.campaign_id for r in refresh.pending(ledger).collect()] == ["b"]
    assert refresh.enrol(marked, ledger).count() == 2

    store = PublishedStore(spark, str(tmp_path / "store"))
    store.write({refresh.FLAGS: marked, refresh.LEDGER_TABLE: ledger, "river": spark.range(3)})

    class Tables:
        campaign = flags

    assert {r.id: r.has_been_computed for r in refresh.reset(spark, Tables, store).collect()} == {"a": None, "b": None, "c": None}
    assert store.read(refresh.LEDGER_TABLE).count() == 0 and store.read("river").count() == 3


def test_rivers_of_one_name_share_tracks_but_not_length(spark):
    rivers = [(1, "Aa", [[(0.0, 0.0), (100.0, 0.0)]]), (2, "Aa", [[(50.0, 0.0), (50.0, 90.0)]]), (3, "Bb", [[(0.0, 0.0), (100.0, 0.0)]]), (4, None, [[(0.0, 0.0), (9.0, 0.0)]])]
    tracks = [("c", "Aa", [[(20.0, 0.0), (60.0, 0.0)]]), ("d", "Aa", [[(40.0, 0.0), (80.0, 0.0)]])]
    trash = spark.createDataFrame([(1, "Aa"), (1, "Aa"), (2, "Aa"), (3, "Bb")], "id long, river_name string")
    got = named_river.named_river_metrics(
        spark.createDataFrame(tracks, f"campaign_id string, river_name string, the_geom {LINE}"), trash, spark.createDataFrame(rivers, f"id long, name string, the_geom {LINE}")
    )
    rows = {r.river_id: r for r in got.collect()}
    assert {i: r.count_trash for i, r in rows.items()} == {1: 2, 2: 2}
    assert [rows[i].distance_monitored for i in (1, 2)] == pytest.approx([60.02, 0.01], abs=1e-6)


def test_older_campaign_columns(spark):
    summary = spark.createDataFrame([("a", 0.0, 0.0, 3.0, 4.0), ("b", None, None, None, None)], "id string, start_x double, start_y double, end_x double, end_y double")
    campaign = spark.createDataFrame([("a", "box", "film.mp4"), ("b", None, None)], "id string, container_url string, blob_name string")
    got = {r.id: (r.distance_start_end, r.container_url, r.blob_name) for r in campaigns.with_media(summary, campaign).collect()}
    assert got == {"a": (5, "box", "film.mp4"), "b": (None, None, None)}


def test_json_values_are_compared_not_texts(spark):
    cases = [
        ('{"a":1.0000000000001,"b":[2]}', '{"a":1,"b":[2]}', True), ('{"a":1}', '{"a":1.1}', False), ('{"n":"x 10000000000001"}', '{"n":"x 10000000000002"}', False),
        ('{"n":"a\\"1"}', '{"n":"a\\"1"}', True), ('{"a":[1,2]}', '{"a":[1]}', False), (None, None, True), ('{"a":1}', None, False),
    ]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(cases)], "i int, a string, b string")
    assert {r.i: r.same for r in rows.select("i", same_json("a", "b").alias("same")).collect()} == {i: same for i, (_, _, same) in enumerate(cases)}


def test_changes_turn_the_old_map_into_the_new_one(spark, tmp_path):
    store = PublishedStore(spark, str(tmp_path / "store"))
    keys = {"segment": "id long", "river": "id long", "trash_river": "id_ref_trash_fk long, id_ref_campaign_fk string", "campaign_river": "id_ref_campaign_fk string"}

    def tables(rivers):
        rest = {name: spark.createDataFrame([], f"{key}, feature_collection string") for name, key in keys.items()}
        return rest | {"river": spark.createDataFrame(rivers, "id long, feature_collection string")}

    store.write(tables([(1, '{"n":1}'), (2, '{"n":2}'), (3, '{"n":3}')]))
    before = store.latest()
    store.write(tables([(1, '{"n":1.0}'), (2, '{"n":5}'), (4, '{"n":4}')]))
    got = {tuple(r) for r in feature_changes(store, before).collect()}
    assert got == {("river", "2", "changed", '{"n":5}'), ("river", "3", "removed", None), ("river", "4", "new", '{"n":4}')}
