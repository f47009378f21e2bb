"""Where litter gathers: hotspots of chained dense sightings, and counts per map tile."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterscope.functions.geometry import lambert_inverse
from litterscope.functions.joins import cut_lineage
from litterscope.operators.graph import connected_components
from litterscope.operators.staging import staged_fixes

_HALF = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if (dx, dy) > (0, 0)]
_AROUND = [*_HALF, (0, 0), *[(-dx, -dy) for dx, dy in _HALF]]
#: A cell is refined into so many parts along each side.
_PARTS = 8


def _facing(rows: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Each row once per offset, with the cell that lies there as ``ox, oy``."""
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
    return rows.withColumn("_o", F.explode(steps)).select(*rows.columns, (F.col("gx") + F.col("_o.dx")).alias("ox"), (F.col("gy") + F.col("_o.dy")).alias("oy"))


def _others(rows: DataFrame) -> DataFrame:
    """The same rows under the names of the facing side."""
    return rows.withColumnsRenamed({"gx": "ox", "gy": "oy"} | {c: f"{c}2" for c in rows.columns if c not in ("gx", "gy")})


def _linked_cells(dense: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of cells (as ``head`` and ``head2``) with dense sightings at most ``radius_m`` apart.

    Parts of cells are compared by their extents first.  Single positions are
    compared only where these settle nothing, so crowded cells cost little.
    """
    spots = dense.select("head", "gx", "gy", "sx", "sy", "x", "y").distinct()
    parts = spots.groupBy("head", "gx", "gy", "sx", "sy").agg(
        *[f(axis).alias(f"{axis}{end}") for axis in "xy" for end, f in (("lo", F.min), ("hi", F.max))], F.min(F.struct("x", "y")).alias("one")
    )
    gaps = [F.greatest(F.col(f"{a}lo") - F.col(f"{a}hi2"), F.col(f"{a}lo2") - F.col(f"{a}hi"), F.lit(0.0)) for a in "xy"]
    near = _facing(parts, _HALF).join(_others(parts), ["ox", "oy"]).where(F.hypot(*gaps) <= radius_m)
    touching = F.hypot(F.col("one.x") - F.col("one2.x"), F.col("one.y") - F.col("one2.y")) <= radius_m
    near = cut_lineage(near.select("head", "head2", "sx", "sy", "sx2", "sy2", touching.alias("sure")))
    sure = near.where("sure").select("head", "head2").distinct()
    open_parts = near.join(sure, ["head", "head2"], "left_anti")
    single = spots.select("head", "sx", "sy", "x", "y")
    compared = open_parts.join(single, ["head", "sx", "sy"]).join(single.withColumnsRenamed({c: f"{c}2" for c in single.columns}), ["head2", "sx2", "sy2"])
    found = compared.where(F.hypot(F.col("x") - F.col("x2"), F.col("y") - F.col("y2")) <= radius_m).select("head", "head2").distinct()
    return sure.unionByName(found)


def hotspots(trash: DataFrame, radius_m: float = 100.0, min_sightings: int = 5) -> DataFrame:
    """One row per hotspot, named by its lowest dense sighting.

    A sighting is dense with ``min_sightings`` or more, itself included, at most
    ``radius_m`` away.  Dense ones within that distance chain into one hotspot;
    any other sighting joins that of its nearest dense one (ties: lowest id), if
    that is near enough.  Repeated ids count once; those without a position take no part.

    Sightings in one cell all lie within the radius of each other, so a cell with
    enough of them is dense as a whole, and only those of emptier cells are
    compared one by one.
    """
    side = radius_m / math.sqrt(2) * (1 - 1e-9)
    part = {axis: F.floor(F.col(axis) / (side / _PARTS)) for axis in "xy"}
    every = trash.dropDuplicates(["id"]).select("id", F.col("id_ref_campaign_fk").alias("campaign"), "time", F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
    placed = every.where("x IS NOT NULL AND y IS NOT NULL").select("*", part["x"].alias("sx"), part["y"].alias("sy"))
    placed = placed.withColumn("gx", F.floor(F.col("sx") / _PARTS)).withColumn("gy", F.floor(F.col("sy") / _PARTS))
    counts = placed.groupBy("gx", "gy").agg(F.count("*").alias("n"))
    rows = cut_lineage(placed.join(counts, ["gx", "gy"]))
    few = rows.where(F.col("n") < min_sightings).select("id", "x", "y", "gx", "gy")
    apart = F.hypot(F.col("x") - F.col("x2"), F.col("y") - F.col("y2"))
    around = _facing(few, _AROUND).join(_others(rows.select("id", "x", "y", "gx", "gy")), ["ox", "oy"]).select("id", "id2", apart.alias("apart"))
    around = cut_lineage(around.where(F.col("apart") <= radius_m))
    lone_dense = around.groupBy("id").count().where(F.col("count") >= min_sightings).select("id")
    dense = rows.where(F.col("n") >= min_sightings).unionByName(rows.join(lone_dense, "id", "left_semi").select(*rows.columns))
    heads = dense.groupBy("gx", "gy").agg(F.min("id").alias("head"))
    dense = cut_lineage(dense.join(heads, ["gx", "gy"]))
    links = _linked_cells(dense, radius_m).select(F.col("head").alias("src"), F.col("head2").alias("dst"))
    labels = connected_components(dense.select(F.col("head").alias("v")).distinct(), cut_lineage(links))
    members = dense.select("id", "head").join(labels.withColumnRenamed("v", "head"), "head").select("id", F.col("label").alias("hotspot_id"))
    nearest = around.join(members.select(F.col("id").alias("id2"), "hotspot_id"), "id2").join(lone_dense, "id", "left_anti")
    joined = nearest.groupBy("id").agg(F.min(F.struct("apart", "id2", "hotspot_id")).alias("to")).select("id", "to.hotspot_id")
    return rows.join(members.unionByName(joined), "id").groupBy("hotspot_id").agg(
        F.count("*").alias("n_sightings"), F.countDistinct("campaign").alias("n_campaigns"), F.avg("x").alias("x"), F.avg("y").alias("y"),
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
    )


def _in_tiles(rows: DataFrame, deepest: int) -> DataFrame:
    """``rows`` with ``lat, lon`` replaced by the web map tile at the deepest zoom; those off the map are left out."""
    n = float(2**deepest)
    x = F.floor(n * (F.col("lon") + 180) / 360)
    y = F.floor(n * (1 - F.asinh(F.tan(F.radians("lat"))) / math.pi) / 2)
    on_map = rows.where("lat BETWEEN -85.05 AND 85.05 AND lon >= -180 AND lon < 180")
    return on_map.select("*", x.cast("int").alias("tile_x"), y.cast("int").alias("tile_y")).drop("lat", "lon")


def map_tiles(points: DataFrame, trash: DataFrame, coarsest: int = 4, deepest: int = 14) -> DataFrame:
    """Surveys, sightings and the commonest litter type per web map tile, from zoom ``coarsest`` to ``deepest``.

    A tile has a row if it holds a located fix of a campaign or a located
    sighting.  Rows are reduced to the deepest tiles first; coarser ones are
    sums over these.
    """
    lon, lat = lambert_inverse(F.col("the_geom.x"), F.col("the_geom.y"))
    visits = _in_tiles(staged_fixes(points).select("lat", "lon", F.col("id_ref_campaign_fk").alias("campaign")), deepest).distinct()
    # Projected before copies are removed, so that the long expressions for a position are evaluated once.
    seen = trash.where("the_geom.x IS NOT NULL AND the_geom.y IS NOT NULL").select("id", lat.alias("lat"), lon.alias("lon"), F.col("id_ref_trash_type_fk").alias("type"))
    seen = _in_tiles(seen.dropDuplicates(["id"]).drop("id"), deepest)
    seen = seen.groupBy("tile_x", "tile_y", "type").agg(F.count("*").alias("n"))

    def every_zoom(rows: DataFrame) -> DataFrame:
        kept = [c for c in rows.columns if not c.startswith("tile_")]
        tile = [F.expr(f"shiftright(tile_{axis}, {deepest} - zoom)").alias(f"tile_{axis}") for axis in "xy"]
        return rows.withColumn("zoom", F.explode(F.sequence(F.lit(coarsest), F.lit(deepest)))).select("zoom", *tile, *kept)

    tile = ["zoom", "tile_x", "tile_y"]
    surveys = every_zoom(visits).groupBy(*tile).agg(F.countDistinct("campaign").alias("n_surveys"))
    by_type = every_zoom(seen).groupBy(*tile, "type").agg(F.sum("n").alias("n"))
    top = F.max(F.when(F.col("type").isNotNull(), F.struct("n", (-F.col("type")).alias("least"))))
    litter = by_type.groupBy(*tile).agg(F.sum("n").alias("n_sightings"), (-top["least"]).alias("top_type_id"))
    return surveys.join(litter, tile, "full").select(
        *tile, F.coalesce("n_surveys", F.lit(0)).cast("long").alias("n_surveys"), F.coalesce("n_sightings", F.lit(0)).cast("long").alias("n_sightings"), "top_type_id"
    )
