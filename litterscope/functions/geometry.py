"""Planar geometry as Spark column expressions.

Everything here stays inside the JVM: plain arithmetic and higher-order array
functions, so whole-stage code generation covers it and no Python runs per row.
Points are ``struct<x,y>``; lines are ``array<array<point>>``; polygons are
``array<array<array<point>>>``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lambert-93 (EPSG:2154) conic constants on the GRS80 ellipsoid: eccentricity,
# cone constant, scale C, false easting, northing of the pole, central meridian.
LAMBERT_E = 0.08181919104281579
LAMBERT_N = 0.725607765053269
LAMBERT_C = 11754255.426096
LAMBERT_X0 = 700000.0
LAMBERT_YS = 12655612.049876
LAMBERT_LON0 = 3.0

# Each round divides the error by 150, so more would change nothing.
_INVERSE_ROUNDS = 8


def _q(phi: Column) -> Column:
    es = F.lit(LAMBERT_E) * F.sin(phi)
    return F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(LAMBERT_E / 2.0))


def lambert_forward(lon: Column, lat: Column) -> tuple[Column, Column]:
    """WGS84 degrees to Lambert-93 metres; returns (x, y)."""
    phi = F.radians(lat)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / _q(phi)
    rho = F.lit(LAMBERT_C) * F.pow(t, F.lit(LAMBERT_N))
    theta = F.lit(LAMBERT_N) * F.radians(lon - F.lit(LAMBERT_LON0))
    return F.lit(LAMBERT_X0) + rho * F.sin(theta), F.lit(LAMBERT_YS) - rho * F.cos(theta)


def lambert_inverse(x: Column, y: Column) -> tuple[Column, Column]:
    """Lambert-93 metres to WGS84 degrees; returns (lon, lat).

    Latitude is the fixed point of phi = pi/2 - 2 atan(t q(phi)).
    """
    dx = x - F.lit(LAMBERT_X0)
    dy = F.lit(LAMBERT_YS) - y
    rho = F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(dx, dy)
    lon = F.degrees(theta / F.lit(LAMBERT_N)) + F.lit(LAMBERT_LON0)
    t = F.pow(rho / F.lit(LAMBERT_C), F.lit(1.0 / LAMBERT_N))
    phi = F.lit(math.pi / 2) - 2 * F.atan(t)
    for _ in range(_INVERSE_ROUNDS):
        # q(phi), written so that ``phi`` stands in it once and the expression stays short.
        q = F.pow(F.lit(2.0) / (F.lit(1.0) + F.lit(LAMBERT_E) * F.sin(phi)) - F.lit(1.0), F.lit(LAMBERT_E / 2.0))
        phi = F.lit(math.pi / 2) - 2 * F.atan(t * q)
    return lon, F.degrees(phi)


def point(x: Column, y: Column) -> Column:
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def line_length(line: Column) -> Column:
    """Planar length of a line: sum over parts of consecutive-vertex distances."""
    return F.aggregate(
        line,
        F.lit(0.0),
        lambda acc, part: acc
        + F.aggregate(
            F.zip_with(
                part,
                F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(1))),
                lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]),
            ),
            F.lit(0.0),
            lambda s, d: s + F.coalesce(d, F.lit(0.0)),
        ),
    )


def explode_edges(df: DataFrame, geom: str, keep: list[str]) -> DataFrame:
    """One row per edge of a line column.

    Output columns: ``keep`` + ``part`` (0-based), ``edge`` (0-based within the
    part), ``ax, ay, bx, by``.  A one-vertex part yields one zero-length edge so
    that it still takes part in distance queries.
    """
    parts = df.select(*keep, F.posexplode(F.col(geom)).alias("part", "_pts"))
    edges = parts.select(
        *keep,
        "part",
        F.posexplode(
            F.when(F.size("_pts") == 1, F.array(F.struct(F.col("_pts")[0].alias("a"), F.col("_pts")[0].alias("b"))))
            .otherwise(
                F.zip_with(
                    F.slice("_pts", 1, F.greatest(F.size("_pts") - 1, F.lit(1))),
                    F.slice("_pts", 2, F.greatest(F.size("_pts") - 1, F.lit(1))),
                    lambda a, b: F.struct(a.alias("a"), b.alias("b")),
                )
            )
        ).alias("edge", "_e"),
    )
    return edges.select(
        *keep,
        "part",
        "edge",
        F.col("_e.a.x").alias("ax"),
        F.col("_e.a.y").alias("ay"),
        F.col("_e.b.x").alias("bx"),
        F.col("_e.b.y").alias("by"),
    ).where(F.col("ax").isNotNull() & F.col("bx").isNotNull())


def edge_param(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Clamped parameter t of the point of edge a-b closest to p (0 for a zero-length edge)."""
    vx = bx - ax
    vy = by - ay
    vv = vx * vx + vy * vy
    raw = ((px - ax) * vx + (py - ay) * vy) / F.when(vv > 0, vv)
    return F.when(vv > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))).otherwise(F.lit(0.0))


def with_closest(df: DataFrame, px: str, py: str, ax: str, ay: str, bx: str, by: str, prefix: str = "") -> DataFrame:
    """Add ``cx, cy, d2`` (closest point on edge a-b to p and squared distance) as staged columns.

    Staging keeps each sub-expression computed once, so generated code stays small.
    Clamped ends return the vertex itself, so ties at shared vertices are exact.
    """
    t = f"{prefix}_t"
    out = df.withColumn(t, edge_param(F.col(px), F.col(py), F.col(ax), F.col(ay), F.col(bx), F.col(by)))
    out = out.withColumn(
        f"{prefix}cx", F.when(F.col(t) == 0, F.col(ax)).when(F.col(t) == 1, F.col(bx)).otherwise(F.col(ax) + F.col(t) * (F.col(bx) - F.col(ax)))
    ).withColumn(
        f"{prefix}cy", F.when(F.col(t) == 0, F.col(ay)).when(F.col(t) == 1, F.col(by)).otherwise(F.col(ay) + F.col(t) * (F.col(by) - F.col(ay)))
    )
    out = out.withColumn(f"{prefix}_dx", F.col(px) - F.col(f"{prefix}cx")).withColumn(f"{prefix}_dy", F.col(py) - F.col(f"{prefix}cy"))
    out = out.withColumn(f"{prefix}d2", F.col(f"{prefix}_dx") * F.col(f"{prefix}_dx") + F.col(f"{prefix}_dy") * F.col(f"{prefix}_dy"))
    return out.drop(t, f"{prefix}_dx", f"{prefix}_dy")


def ring_edges(polygon: str) -> Column:
    """Every edge of every ring of a polygon column, as ``struct<a: point, b: point>``."""
    return F.expr(
        f"flatten(transform(flatten({polygon}), r -> filter(zip_with(slice(r, 1, greatest(size(r) - 1, 1)), "
        "slice(r, 2, greatest(size(r) - 1, 1)), (a, b) -> named_struct('a', a, 'b', b)), e -> e.b IS NOT NULL)))"
    )


def _parity(edges: Column, px: str, py: str) -> Column:
    """``c``: edges crossed by the ray from the point to +x; ``on``: whether it lies on an edge."""
    x, y = F.col(px), F.col(py)

    def crosses(e: Column) -> Column:
        a, b = e["a"], e["b"]
        return ((a["y"] > y) != (b["y"] > y)) & (x < a["x"] + F.try_divide((y - a["y"]) * (b["x"] - a["x"]), b["y"] - a["y"]))

    def touches(e: Column) -> Column:
        a, b = e["a"], e["b"]
        level = (b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"]) == 0
        return level & x.between(F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"])) & y.between(F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"]))

    def add(done: Column, e: Column) -> Column:
        return F.struct((done["c"] + F.when(crosses(e), 1).otherwise(0)).alias("c"), (done["on"] | touches(e)).alias("on"))

    return F.aggregate(edges, F.struct(F.lit(0).alias("c"), F.lit(False).alias("on")), add)


def inside_edges(edges: Column, px: str, py: str) -> Column:
    """True when point (px, py) lies strictly inside the area that the ring edges bound.

    Crossing parity handles holes and several polygons; a point on any edge
    (boundary or hole outline) is outside.  Edges that don't reach the point's
    height change nothing and may be left out.
    """
    found = _parity(edges, px, py)
    return (~found["on"]) & (found["c"] % 2 == 1)


def strictly_contains(polygon: str, px: str, py: str) -> Column:
    """True when the polygon column strictly contains point (px, py).  Arguments are column names."""
    return inside_edges(ring_edges(polygon), px, py)


def touches_or_inside(polygon: str, px: str, py: str) -> Column:
    """True when (px, py) lies inside the polygon or on its boundary."""
    found = _parity(ring_edges(polygon), px, py)
    return found["on"] | (found["c"] % 2 == 1)


def to_lonlat_line(line: Column, digits: int = 9) -> Column:
    """Reproject every vertex of a line to ``[lon, lat]`` pairs rounded to ``digits``."""

    def conv(p):
        lon, lat = lambert_inverse(p["x"], p["y"])
        return F.array(F.round(lon, digits), F.round(lat, digits))

    return F.transform(line, lambda part: F.transform(part, conv))
