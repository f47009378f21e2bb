"""Declared schemas of the raw survey and fixed geography tables.

Positions are planar Lambert-93 metres: ``point`` is ``struct<x,y>``, a line is
``array<array<point>>`` (pieces, then vertices) and a polygon is
``array<array<array<point>>>`` (polygons, rings, vertices; shell first).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
LINE = ArrayType(ArrayType(POINT))
POLYGON = ArrayType(ArrayType(ArrayType(POINT)))
TS = TimestampNTZType()


def _s(*fields):
    return StructType([StructField(n, t) for n, t in fields])


CAMPAIGN = _s(
    ("id", StringType()),
    ("locomotion", StringType()),
    ("isaidriven", BooleanType()),
    ("remark", StringType()),
    ("id_ref_user_fk", StringType()),
    ("riverside", StringType()),
    ("createdon", TS),
    ("has_been_computed", BooleanType()),
    ("container_url", StringType()),
    ("blob_name", StringType()),
    ("id_ref_model_fk", StringType()),
)

TRAJECTORY_POINT = _s(
    ("id", LongType()),
    ("the_geom", POINT),
    ("id_ref_campaign_fk", StringType()),
    ("elevation", DoubleType()),
    ("time", TS),
    ("speed", DoubleType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("createdon", TS),
)

TRASH = _s(
    ("id", LongType()),
    ("id_ref_campaign_fk", StringType()),
    ("the_geom", POINT),
    ("elevation", DoubleType()),
    ("id_ref_trash_type_fk", LongType()),
    ("precision", DoubleType()),
    ("id_ref_model_fk", StringType()),
    ("time", TS),
    ("createdon", TS),
)

VOLUNTEER = _s(("id", StringType()), ("firstname", StringType()), ("createdon", TS))
TRASH_TYPE = _s(("id", LongType()), ("name", StringType()))
RIVER = _s(
    ("id", LongType()),
    ("code", StringType()),
    ("name", StringType()),
    ("importance", IntegerType()),
    ("the_geom", LINE),
)
SEGMENT = _s(
    ("id", LongType()),
    ("code", StringType()),
    ("id_ref_river_fk", LongType()),
    ("importance", IntegerType()),
    ("the_geom", LINE),
)
MUNICIPALITY = _s(
    ("code", StringType()),
    ("name", StringType()),
    ("id_ref_department_fk", LongType()),
    ("the_geom", POLYGON),
)
DEPARTMENT = _s(
    ("id", LongType()),
    ("code", StringType()),
    ("name", StringType()),
    ("id_ref_state_fk", LongType()),
    ("the_geom", POLYGON),
)
ADMIN_STATE = _s(("id", LongType()), ("code", StringType()), ("name", StringType()))
COUNTRY = _s(("code", StringType()), ("name", StringType()), ("the_geom", POLYGON))
COASTLINE = _s(("id", StringType()), ("the_geom", LINE))

# Work ledger: one row per enrolled campaign with its two completion flags.
LEDGER = _s(
    ("campaign_id", StringType()),
    ("campaign_has_been_computed", BooleanType()),
    ("river_has_been_computed", BooleanType()),
)

RAW_TABLES = {
    "campaign": CAMPAIGN,
    "trajectory_point": TRAJECTORY_POINT,
    "trash": TRASH,
    "volunteer": VOLUNTEER,
    "trash_type": TRASH_TYPE,
    "river": RIVER,
    "segment": SEGMENT,
    "municipality": MUNICIPALITY,
    "department": DEPARTMENT,
    "admin_state": ADMIN_STATE,
    "country": COUNTRY,
    "coastline": COASTLINE,
}
