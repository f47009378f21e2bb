"""Litter breakdown by type and GeoJSON map features.

Each feature is one JSON text ``{"type": "Feature", "geometry": G,
"properties": P}``.  Properties are built as a struct and serialised with
``to_json``, which drops null members at every depth; coordinates are
reprojected to WGS84 ``[lon, lat]`` rounded to 9 decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterscope.functions.geometry import lambert_inverse, to_lonlat_line

NO_TYPE = "no_type"


def trash_by_type(trash_river: DataFrame, trash: DataFrame, trash_type: DataFrame) -> DataFrame:
    """Distinct assigned sightings per grain ('segment', 'river', 'campaign'), grain id and type."""
    types = trash.select(F.col("id").alias("id_ref_trash_fk"), F.col("id_ref_trash_type_fk").alias("type_id")).dropDuplicates(
        ["id_ref_trash_fk"]
    )
    s = trash_river.join(types, "id_ref_trash_fk", "left")
    grains = [("segment", "id_ref_segment_fk"), ("river", "id_ref_river_fk"), ("campaign", "id_ref_campaign_fk")]
    parts = [
        s.where(F.col(c).isNotNull())
        .groupBy(F.col(c).cast("string").alias("grain_id"), "type_id")
        .agg(F.countDistinct("id_ref_trash_fk").alias("n"))
        .withColumn("grain", F.lit(g))
        for g, c in grains
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    names = trash_type.select(F.col("id").alias("type_id"), F.col("name").alias("_name"), F.lit(True).alias("_known"))
    return out.join(names, "type_id", "left").select(
        "grain", "grain_id", "type_id", F.when(F.col("_known"), F.col("_name")).otherwise(NO_TYPE).alias("type_name"), "n"
    )


def breakdown_arrays(by_type: DataFrame, grain: str) -> DataFrame:
    """``grain_id, trashes_by_type``: array of one-key maps {type_name: n} sorted by name then type id.

    A known type without a name has the key ``null``, since a map key can't be missing.
    """
    rows = by_type.where(F.col("grain") == grain)
    agg = rows.groupBy("grain_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("type_name").alias("k"), F.col("type_id").alias("t"), F.col("n").alias("n")))).alias("_b")
    )
    return agg.select("grain_id", F.transform("_b", lambda e: F.create_map(F.coalesce(e["k"], F.lit("null")), e["n"])).alias("trashes_by_type"))


def _feature(geometry: Column, properties: Column) -> Column:
    return F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(F.to_json(geometry), F.lit("null")),
        F.lit(',"properties":'),
        F.coalesce(F.to_json(properties), F.lit("{}")),
        F.lit("}"),
    )


def _multiline(line: Column) -> Column:
    return F.when(
        line.isNotNull(), F.struct(F.lit("MultiLineString").alias("type"), to_lonlat_line(line).alias("coordinates"))
    )


def _lonlat(x: Column, y: Column) -> Column:
    lon, lat = lambert_inverse(x, y)
    return F.array(F.round(lon, 9), F.round(lat, 9))


def segment_features(segment: DataFrame, pub_segment: DataFrame, pub_river: DataFrame, river: DataFrame, by_type: DataFrame) -> DataFrame:
    seg_b = breakdown_arrays(by_type, "segment").withColumnRenamed("grain_id", "_sid")
    riv_b = breakdown_arrays(by_type, "river").select(F.col("grain_id").alias("_rid"), F.col("trashes_by_type").alias("_rtbt"))
    pr = pub_river.select(
        F.col("id").alias("_rid_l"),
        F.col("trash_per_km").alias("_r_tpk"),
        F.col("distance_monitored").alias("_r_dm"),
        F.col("nb_campaign").alias("_r_nb"),
    )
    rv = river.select(F.col("id").alias("_rid_l2"), F.col("code").alias("_r_code"), F.col("name").alias("_r_name"))
    s = (
        segment.select("id", "code", "importance", "id_ref_river_fk", "the_geom")
        .join(pub_segment.select("id", "trash_per_km", "distance_monitored", "nb_campaign"), "id", "left")
        .join(seg_b, F.col("id").cast("string") == F.col("_sid"), "left")
        .join(rv, F.col("id_ref_river_fk") == F.col("_rid_l2"), "left")
        .join(pr, F.col("id_ref_river_fk") == F.col("_rid_l"), "left")
        .join(riv_b, F.col("id_ref_river_fk").cast("string") == F.col("_rid"), "left")
    )
    river_props = F.struct(
        F.col("_rid_l2").alias("id"),
        F.col("_r_code").alias("code"),
        F.col("_r_name").alias("name"),
        F.col("_r_tpk").alias("trash_per_km"),
        F.col("_r_dm").alias("distance_monitored"),
        F.col("_r_nb").alias("nb_campaign"),
        F.col("_rtbt").alias("trashes_by_type"),
    )
    props = F.struct(
        "id", "code", "trash_per_km", "distance_monitored", "nb_campaign", "trashes_by_type", "importance", river_props.alias("river")
    )
    return s.select("id", _feature(_multiline(F.col("the_geom")), props).alias("feature"))


def river_features(river: DataFrame, pub_river: DataFrame, by_type: DataFrame) -> DataFrame:
    riv_b = breakdown_arrays(by_type, "river").withColumnRenamed("grain_id", "_rid")
    r = (
        river.select("id", "code", "name", "importance", "the_geom")
        .join(pub_river.select("id", "trash_per_km", "distance_monitored", "nb_campaign"), "id", "left")
        .join(riv_b, F.col("id").cast("string") == F.col("_rid"), "left")
    )
    props = F.struct("id", "code", "name", "importance", "trash_per_km", "distance_monitored", "nb_campaign", "trashes_by_type")
    return r.select("id", _feature(_multiline(F.col("the_geom")), props).alias("feature"))


def _with_volunteer(campaign: DataFrame, volunteer: DataFrame) -> DataFrame:
    """Campaigns with their volunteer's first name, joined here because a few volunteers own most sightings."""
    names = volunteer.select(F.col("id").alias("_uid"), "firstname")
    own = campaign.select(F.col("id").alias("id_ref_campaign_fk"), "isaidriven", F.col("id_ref_user_fk").alias("_uid"))
    return own.join(names, "_uid", "left").drop("_uid")


def trash_features(trash_river, trash, trash_type, campaign, volunteer, river) -> DataFrame:
    t = trash.dropDuplicates(["id"]).select(
        F.col("id").alias("id_ref_trash_fk"), F.col("id_ref_trash_type_fk").alias("type_id"), "time"
    )
    tt = trash_type.select(F.col("id").alias("type_id"), F.col("name").alias("type_name"))
    c = _with_volunteer(campaign, volunteer)
    rv = river.select(F.col("id").alias("id_ref_river_fk"), F.col("code").alias("river_code"), F.col("name").alias("river_name"))
    j = (
        trash_river.join(t, "id_ref_trash_fk", "left")
        .join(tt, "type_id", "left")
        .join(c, "id_ref_campaign_fk", "left")
        .join(rv, "id_ref_river_fk", "left")
    )
    geom = F.when(
        F.col("x").isNotNull() & F.col("y").isNotNull(),
        F.struct(F.lit("Point").alias("type"), _lonlat(F.col("x"), F.col("y")).alias("coordinates")),
    )
    props = F.struct(
        F.col("id_ref_trash_fk").alias("id"),
        F.col("id_ref_trash_fk").alias("trash_id"),
        "type_id",
        "type_name",
        F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("time"),
        "id_ref_campaign_fk",
        "isaidriven",
        "firstname",
        F.col("id_ref_river_fk").alias("river_id"),
        "river_code",
        "river_name",
    )
    return j.select(F.col("id_ref_trash_fk").alias("trash_id"), _feature(geom, props).alias("feature"))


def campaign_features(campaign_river, campaign, volunteer, river, by_type) -> DataFrame:
    cb = breakdown_arrays(by_type, "campaign").withColumnRenamed("grain_id", "id_ref_campaign_fk")
    c = _with_volunteer(campaign, volunteer)
    rv = river.select(F.col("id").alias("id_ref_river_fk"), F.col("code").alias("river_code"), F.col("name").alias("river_name"))
    j = campaign_river.join(cb, "id_ref_campaign_fk", "left").join(c, "id_ref_campaign_fk", "left").join(
        rv, "id_ref_river_fk", "left"
    )
    verts = F.col("the_geom")[0]
    geom = (
        F.when(F.size(verts) == 1, F.struct(F.lit("Point").alias("type"), _lonlat(verts[0]["x"], verts[0]["y"]).alias("coordinates")))
    )
    line = F.struct(F.lit("LineString").alias("type"), to_lonlat_line(F.col("the_geom"))[0].alias("coordinates"))
    props = F.struct(
        F.col("id_ref_campaign_fk").alias("id"),
        F.col("id_ref_campaign_fk").alias("campaign_id"),
        "trashes_by_type",
        "distance",
        "trash_per_km",
        "trash_count",
        "isaidriven",
        "firstname",
        F.col("id_ref_river_fk").alias("river_id"),
        "river_code",
        "river_name",
    )
    feat_point = _feature(geom, props)
    feat_line = _feature(line, props)
    return j.select(
        F.col("id_ref_campaign_fk").alias("campaign_id"),
        F.when(F.size(verts) == 1, feat_point).otherwise(feat_line).alias("feature"),
    )
