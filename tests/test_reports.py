"""Report and store rules on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from litterscope.operators import features
from litterscope.plans import jobs
from litterscope.plans.store import PublishedStore


def test_unsurveyed_rivers_have_no_coverage_ratio(spark, sf0001):
    rows = jobs.river_coverage_ratio(spark, sf0001).collect()
    assert any(r.ratio is None for r in rows) and any(r.ratio for r in rows)
    for r in rows:
        assert (r.ratio is None) == (r.distance_monitored is None or not r.length_m)
        assert r.ratio is None or 0 <= r.ratio <= 1 + 1e-9


def test_store_recovers_from_a_broken_write(spark, tmp_path):
    store = PublishedStore(spark, str(tmp_path / "store"))
    good = spark.range(3)
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail for this test")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        store.write({"a": good, "b": broken})
    assert store.latest() is None
    store.write({"a": good, "b": good})
    assert store.read("b").count() == 3


def test_type_without_a_name_is_not_no_type(spark):
    links = spark.createDataFrame([(1, 5, 7, "c"), (2, 5, 7, "c"), (3, 5, 7, "c")], "id_ref_trash_fk long, id_ref_segment_fk long, id_ref_river_fk long, id_ref_campaign_fk string")
    trash = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "id long, id_ref_trash_type_fk long")
    types = spark.createDataFrame([(1, None)], "id long, name string")
    by_type = features.trash_by_type(links, trash, types)
    got = {(r.type_id, r.type_name) for r in by_type.where("grain = 'river'").collect()}
    assert got == {(1, None), (9, "no_type"), (None, "no_type")}
    assert features.breakdown_arrays(by_type, "river").first().trashes_by_type == [{"null": 1}, {"no_type": 1}, {"no_type": 1}]
