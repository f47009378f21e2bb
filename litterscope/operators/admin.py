"""Administrative labels of sightings: municipality, department, state, country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterscope.functions.geometry import lambert_inverse
from litterscope.operators.spatial import point_in_polygons

LABEL_COLUMNS = [
    "municipality_code",
    "municipality_name",
    "department_code",
    "department_name",
    "state_code",
    "state_name",
    "country_code",
    "country_name",
]


def admin_labels(
    points: DataFrame,
    municipality: DataFrame,
    department: DataFrame,
    admin_state: DataFrame,
    country: DataFrame | None = None,
) -> DataFrame:
    """Labels for points ``id, px, py``; every input id gets one row (null labels when unmatched).

    Without ``country``, the country labels are left out.

    Municipality and country are independent strict-containment matches (ties:
    lowest code); department and state follow the municipality's keys.
    """
    muni = point_in_polygons(points, municipality, pid=["id"], poly_id="code")
    m = municipality.select(
        F.col("code").alias("municipality_code"),
        F.col("name").alias("municipality_name"),
        F.col("id_ref_department_fk").alias("_dep"),
    )
    d = department.select(
        F.col("id").alias("_dep"),
        F.col("code").alias("department_code"),
        F.col("name").alias("department_name"),
        F.col("id_ref_state_fk").alias("_state"),
    )
    s = admin_state.select(F.col("id").alias("_state"), F.col("code").alias("state_code"), F.col("name").alias("state_name"))
    labelled = (
        points.select("id")
        .join(muni.withColumnRenamed("code", "municipality_code"), "id", "left")
        .join(m, "municipality_code", "left")
        .join(d, "_dep", "left")
        .join(s, "_state", "left")
    )
    if country is None:
        return labelled.select("id", *[c for c in LABEL_COLUMNS if not c.startswith("country")])
    ctry = point_in_polygons(points, country, pid=["id"], poly_id="code").withColumnRenamed("code", "country_code")
    c = country.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"))
    labelled = labelled.join(ctry, "id", "left").join(c, "country_code", "left")
    return labelled.select("id", *LABEL_COLUMNS)


TRASH_COLUMNS = [
    "id",
    "id_ref_campaign_fk",
    "x",
    "y",
    "elevation",
    "id_ref_trash_type_fk",
    "precision",
    "id_ref_model_fk",
    "time",
    "createdon",
    "lat",
    "lon",
] + LABEL_COLUMNS


def published_trash(trash: DataFrame, municipality, department, admin_state, country) -> DataFrame:
    """Distinct sightings with x, y, WGS84 lat/lon and administrative labels."""
    t = trash.dropDuplicates(["id"]).withColumn("x", F.col("the_geom.x")).withColumn("y", F.col("the_geom.y"))
    lon, lat = lambert_inverse(F.col("x"), F.col("y"))
    t = t.withColumn("lat", F.when(F.col("x").isNotNull(), lat)).withColumn("lon", F.when(F.col("x").isNotNull(), lon))
    labels = admin_labels(
        t.select("id", F.col("x").alias("px"), F.col("y").alias("py")), municipality, department, admin_state, country
    )
    return t.join(labels, "id", "left").select(*TRASH_COLUMNS)
