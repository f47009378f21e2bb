"""Differences between the map features of two versions of the published tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterscope.plans.store import PublishedStore

#: Map layers: the published table that holds a layer's features, and the column that names them.
LAYERS = {
    "segment": ("segment", "id"),
    "river": ("river", "id"),
    "trash": ("trash_river", "id_ref_trash_fk"),
    "campaign": ("campaign_river", "id_ref_campaign_fk"),
}
#: A JSON string or number.
_VALUE = r'"(?:[^"\\]|\\.)*"|-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?'


def same_json(a: str, b: str, tolerance: float = 1e-9) -> Column:
    """Whether two JSON texts of one layout hold the same values, numbers up to a relative difference."""
    values = [F.regexp_extract_all(F.col(c), F.lit(_VALUE), F.lit(0)) for c in (a, b)]
    layout = [F.regexp_replace(F.col(c), _VALUE, "#") for c in (a, b)]

    def close(x: Column, y: Column) -> Column:
        m, n = x.try_cast("double"), y.try_cast("double")
        return (x == y) | F.coalesce(F.abs(m - n) <= tolerance * F.greatest(F.abs(m), F.abs(n)), F.lit(False))

    alike = (layout[0] == layout[1]) & F.forall(F.zip_with(*values, close), lambda ok: ok)
    return F.col(a).eqNullSafe(F.col(b)) | F.coalesce(alike, F.lit(False))


def feature_changes(store: PublishedStore, before: int, after: int | None = None) -> DataFrame:
    """``layer, feature_key, change, feature``: what a map that shows version ``before`` lacks of ``after``.

    ``change`` is 'new', 'changed' or 'removed' (without a feature).  Buckets
    whose files both versions share are not read.
    """

    def layer(name: str) -> DataFrame:
        table, key = LAYERS[name]
        old, new = store.files(table, before), store.files(table, after)
        differ = [bucket for bucket in old.keys() | new.keys() if old.get(bucket) != new.get(bucket)]
        sides = [
            store.read(table, differ, version).select(F.col(key).cast("string").alias("feature_key"), F.col("feature_collection").alias(side), F.lit(True).alias(f"in_{side}"))
            for side, version in (("old", before), ("new", after))
        ]
        both = sides[0].join(sides[1], "feature_key", "full")
        change = F.when(F.col("in_old").isNull(), "new").when(F.col("in_new").isNull(), "removed").when(~same_json("old", "new"), "changed")
        return both.select(F.lit(name).alias("layer"), "feature_key", change.alias("change"), F.col("new").alias("feature")).where("change IS NOT NULL")

    return reduce(DataFrame.unionByName, map(layer, LAYERS))
