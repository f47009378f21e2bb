"""Spatial joins expressed as grid-keyed equi joins.

A uniform grid turns "near" and "inside" into equality on cell keys, so Spark
plans ordinary hash or sort-merge joins that partition by cell; no Cartesian
product is ever formed.

Exact nearest neighbours without a search radius use two grids and a pyramid:
targets (edges, or points as zero-length edges) are registered in every cell
that lies within the search distance of their bounding box, and each query
point looks into its own cell alone.  A winner within the search distance is
final.  Points not settled move on to a coarser grid, and the few that are far
from all targets descend a pyramid of cells, which leaves out all cells that
cannot hold their nearest target.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from litterscope.functions.geometry import inside_edges, ring_edges, with_closest
from litterscope.functions.joins import cut_lineage


def _touching(targets: DataFrame, size: Column, pad: float = 0.0, left: float = 0.0, low: float = 0.0) -> DataFrame:
    """Each target once for every cell ``gx, gy`` that its bounding box, widened by ``pad``, touches."""

    def cells(a: str, b: str, origin: float) -> Column:
        return F.explode(F.sequence(F.floor((F.least(a, b) - pad - origin) / size), F.floor((F.greatest(a, b) + pad - origin) / size)))

    return targets.withColumn("gx", cells("ax", "bx", left)).withColumn("gy", cells("ay", "by", low))


def _search_distance(targets: DataFrame, keys: Sequence[str], cell: float) -> float:
    """Half of ``cell``, or less where targets crowd, so that a point meets a handful of them however many there are."""
    c = F.lit(float(cell))
    extent = F.greatest(F.abs(F.col("bx") - F.col("ax")), F.abs(F.col("by") - F.col("ay")))
    counts = targets.groupBy(*keys, F.floor(F.col("ax") / c), F.floor(F.col("ay") / c)).agg(F.count("*").alias("n"), F.sum(extent).alias("m"))
    crowd, length = counts.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n"), F.sum("m") / F.sum("n")).first()
    return max(cell * min(1.0, (3.0 / (crowd or 1.0)) ** 0.5), min(length or 0.0, cell)) / 2


def _least_distances(points: DataFrame, targets: DataFrame, pid: Sequence[str], keys: Sequence[str], reach: float) -> DataFrame:
    """Every point with its cell and ``least``, the squared distance to its nearest target if that lies within ``reach``.

    Beyond ``reach``, ``least`` is too large or null.
    """
    size = F.lit(2.0 * reach)
    placed = points.withColumn("gx", F.floor(F.col("px") / size)).withColumn("gy", F.floor(F.col("py") / size))
    pairs = placed.join(_touching(targets, size, reach), [*keys, "gx", "gy"], "left")
    return with_closest(pairs, "px", "py", "ax", "ay", "bx", "by").groupBy(*keys, "gx", "gy", *pid, "px", "py").agg(F.min("d2").alias("least"))


def _at_least_distance(found: DataFrame, targets: DataFrame, pid: Sequence[str], tid: Sequence[str], keys: Sequence[str], reach: float) -> DataFrame:
    """``pid + tid + [cx, cy, d2]`` of the targets at the distance ``least``; ties go to the lowest ``tid``.

    Distances are measured again here, which costs less than to carry every pair's target through an aggregation.
    """
    pairs = found.join(_touching(targets, F.lit(2.0 * reach), reach), [*keys, "gx", "gy"])
    measured = with_closest(pairs, "px", "py", "ax", "ay", "bx", "by")
    # The filter must not move below the measured columns, where it would repeat them many times over.
    # Spark leaves it above an expression that depends on the row's number.
    best = measured.withColumn("d2", F.when(F.monotonically_increasing_id() >= 0, F.col("d2"))).where("d2 = least")
    return _lowest(best.groupBy(*keys, "gx", "gy", *pid), pid, tid)


def _lowest(pairs: GroupedData, pid: Sequence[str], tid: Sequence[str]) -> DataFrame:
    best = pairs.agg(F.min(F.struct("d2", *tid, "cx", "cy")).alias("b"))
    return best.select(*pid, *[F.col(f"b.{c}").alias(c) for c in tid], "b.cx", "b.cy", "b.d2")


def nearest_targets(
    points: DataFrame,
    targets: DataFrame,
    *,
    pid: Sequence[str],
    tid: Sequence[str],
    keys: Sequence[str] = (),
    k: int = 1,
    cell: float = 500.0,
    max_distance: float | None = None,
    strict: bool = False,
) -> DataFrame:
    """Exact k nearest targets of every point.

    ``points`` has columns ``pid + keys + [px, py]``, one row per ``pid``; ``targets`` has
    ``keys + tid + [ax, ay, bx, by]`` (an edge; a point target has b = a).  A
    target only matches points with equal ``keys``.  Ties are broken by
    ``tid`` in order.  Returns ``pid + tid + [cx, cy, distance]`` (closest point
    and distance) plus ``rank`` when ``k > 1``.  With ``max_distance`` only
    the nearest target within it (strictly, if ``strict``) is returned; a point
    with none is absent.
    """
    pid, tid, keys = list(pid), list(tid), list(keys)
    points = points.select(*pid, *keys, "px", "py").where(F.col("px").isNotNull() & F.col("py").isNotNull())
    targets = targets.select(*keys, *tid, "ax", "ay", "bx", "by")
    out_cols = [*pid, *tid, "cx", "cy", F.sqrt("d2").alias("distance")]

    if max_distance is not None:
        limit = F.lit(float(max_distance) ** 2)
        found = _least_distances(points, targets, pid, keys, max_distance)
        found = found.where(F.col("least") < limit if strict else F.col("least") <= limit)
        return _at_least_distance(found, targets, pid, tid, keys, max_distance).select(*out_cols)
    if k > 1:
        return _measured_in_reach(points, targets, pid, tid, keys, k, cell).select(*out_cols, "rank")

    reach = _search_distance(targets, keys, cell)
    results = []
    for distance in (reach, 8 * reach):
        found = cut_lineage(_least_distances(points, targets, pid, keys, distance))
        settled = F.coalesce(F.col("least") <= F.lit(distance * distance), F.lit(False))
        results.append(_at_least_distance(found.where(settled), targets, pid, tid, keys, distance))
        points = found.where(~settled).select(*pid, *keys, "px", "py")
        if points.isEmpty():
            break
    else:
        results.append(_measured_in_reach(points, targets, pid, tid, keys, 1, 8 * reach).drop("rank"))
    return reduce(DataFrame.unionByName, results).select(*out_cols)


def _measured_in_reach(
    points: DataFrame, targets: DataFrame, pid: Sequence[str], tid: Sequence[str], keys: Sequence[str], k: int, cell: float
) -> DataFrame:
    """``pid + tid + [cx, cy, d2, rank]``: the ``k`` nearest targets, however far, found through a pyramid of cells.

    Targets are counted in cells of ``cell`` metres, and those in coarser ones,
    four times as wide each.  From the coarsest level down, a point keeps the
    cells that may hold one of its ``k`` nearest: the counts of the cells that
    lie wholly within some distance bound it, and what begins beyond is left
    out.  Only targets in the cells kept at the finest level are measured, so a
    point far from all targets meets a few of them too.
    """
    x0, y0 = F.least("ax", "bx"), F.least("ay", "by")
    box = targets.agg(F.min(x0), F.min(y0), F.max(F.greatest("ax", "bx")), F.max(F.greatest("ay", "by"))).first()
    left, low, right, high = (v or 0.0 for v in box)
    span = max(right - left, high - low)
    placed = _touching(targets, F.lit(float(cell)), 0.0, left, low)
    # A target counts in the cell of its first end alone, which bounds its distance.
    own_cell = (F.floor((F.col("ax") - left) / cell) == F.col("gx")) & (F.floor((F.col("ay") - low) / cell) == F.col("gy"))
    counts = [cut_lineage(placed.groupBy(*keys, "gx", "gy").agg(F.count_if(own_cell).alias("n")))]
    while cell * 4 ** (len(counts) - 1) <= span:
        wider = counts[-1].groupBy(*keys, F.shiftright("gx", 2).alias("gx"), F.shiftright("gy", 2).alias("gy"))
        counts.append(wider.agg(F.sum("n").alias("n")))

    own = Window.partitionBy(*pid)
    zero = F.lit(0).cast("long")
    kept = points.select(*pid, *keys, "px", "py", zero.alias("ux"), zero.alias("uy"))
    for level in reversed(range(len(counts))):
        size = cell * 4**level
        x, y = F.col("px") - left - F.col("gx") * size, F.col("py") - low - F.col("gy") * size
        near = [F.greatest(-v, v - size, F.lit(0.0)) for v in (x, y)]
        far = [F.greatest(F.abs(v), F.abs(v - size)) for v in (x, y)]
        inner = counts[level].select("*", F.shiftright("gx", 2).alias("ux"), F.shiftright("gy", 2).alias("uy"))
        if not keys and len(counts) - level <= 5:
            # The coarsest level has one cell and each next one at most 16 times as many, so these have 65,536 at most.
            inner = F.broadcast(inner)
        cells = kept.join(inner, [*keys, "ux", "uy"]).select(
            *pid, *keys, "px", "py", "gx", "gy", "n", F.hypot(*near).alias("near"), F.hypot(*far).alias("far")
        )
        within = cells.withColumn("within", F.sum("n").over(own.orderBy("far")))
        bound = F.min(F.when(F.col("within") >= k, F.col("far"))).over(own)
        # A millimetre covers rounding at the borders of cells.
        kept = within.withColumn("bound", bound).where("bound IS NULL OR near <= bound + 0.001").select(
            *pid, *keys, "px", "py", F.col("gx").alias("ux"), F.col("gy").alias("uy")
        )
    pairs = kept.join(placed.withColumnsRenamed({"gx": "ux", "gy": "uy"}), [*keys, "ux", "uy"])
    measured = with_closest(pairs, "px", "py", "ax", "ay", "bx", "by")
    if k == 1:
        return _lowest(measured.groupBy(*pid), pid, tid).withColumn("rank", F.lit(1))
    # A long target may be met in several cells.
    measured = measured.select(*pid, *tid, "cx", "cy", "d2").dropDuplicates([*pid, *tid])
    ranked = measured.withColumn("rank", F.row_number().over(own.orderBy("d2", *tid)))
    return ranked.where(F.col("rank") <= k)


def nearest_points(points: DataFrame, targets: DataFrame, *, pid: str, tid: Sequence[str], k: int = 1, cell: float = 500.0) -> DataFrame:
    """Exact ``k`` nearest of the target points ``tid + [ax, ay]`` for every point ``pid, px, py``.

    Targets are counted in cells of ``cell`` metres, and those in coarser ones,
    four times as wide each.  From the coarsest level down, a point keeps the
    cells that may hold one of its ``k`` nearest: the counts of the cells that
    lie wholly within some distance bound it, and what begins beyond is left
    out.  Only targets in the cells kept at the finest level are measured, so a
    point far from all targets meets a few of them too.  Ties go to the lowest
    ``tid``.  Returns ``pid + tid + [distance, rank]``, fewer than ``k`` rows
    where there are fewer targets; points without a position are absent.
    """
    box = targets.agg(F.min("ax"), F.min("ay"), F.greatest(F.max("ax") - F.min("ax"), F.max("ay") - F.min("ay"))).first()
    left, low, span = (v or 0.0 for v in box)
    placed = targets.select(*tid, "ax", "ay", F.floor((F.col("ax") - left) / cell).alias("gx"), F.floor((F.col("ay") - low) / cell).alias("gy"))
    counts = [cut_lineage(placed.groupBy("gx", "gy").agg(F.count("*").alias("n")))]
    while cell * 4 ** (len(counts) - 1) <= span:
        wider = counts[-1].groupBy(F.shiftright("gx", 2).alias("gx"), F.shiftright("gy", 2).alias("gy"))
        counts.append(wider.agg(F.sum("n").alias("n")))

    own = Window.partitionBy(pid)
    kept = points.where("px IS NOT NULL AND py IS NOT NULL").select(pid, "px", "py", F.lit(0).cast("long").alias("ux"), F.lit(0).cast("long").alias("uy"))
    for level in reversed(range(len(counts))):
        size = cell * 4**level
        x, y = F.col("px") - left - F.col("gx") * size, F.col("py") - low - F.col("gy") * size
        near = [F.greatest(-v, v - size, F.lit(0.0)) for v in (x, y)]
        far = [F.greatest(F.abs(v), F.abs(v - size)) for v in (x, y)]
        inner = counts[level].select("*", F.shiftright("gx", 2).alias("ux"), F.shiftright("gy", 2).alias("uy"))
        if len(counts) - level <= 5:
            # The coarsest level has one cell and each next one at most 16 times as many, so these have 65,536 at most.
            inner = F.broadcast(inner)
        cells = kept.join(inner, ["ux", "uy"]).select(
            pid, "px", "py", "gx", "gy", "n", F.hypot(*near).alias("near"), F.hypot(*far).alias("far")
        )
        within = cells.withColumn("within", F.sum("n").over(own.orderBy("far")))
        bound = F.min(F.when(F.col("within") >= k, F.col("far"))).over(own)
        # A millimetre covers rounding at the borders of cells.
        kept = within.withColumn("bound", bound).where("bound IS NULL OR near <= bound + 0.001").select(
            pid, "px", "py", F.col("gx").alias("ux"), F.col("gy").alias("uy")
        )
    measured = kept.join(placed.withColumnsRenamed({"gx": "ux", "gy": "uy"}), ["ux", "uy"])
    dx, dy = F.col("px") - F.col("ax"), F.col("py") - F.col("ay")
    ranked = measured.withColumn("d2", dx * dx + dy * dy).withColumn("rank", F.row_number().over(own.orderBy("d2", *tid)))
    return ranked.where(F.col("rank") <= k).select(pid, *tid, F.sqrt("d2").alias("distance"), "rank")


def point_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    *,
    pid: Sequence[str],
    poly_id: str,
    geom: str = "the_geom",
    cell: float | None = None,
) -> DataFrame:
    """The polygon that strictly contains each point (ties: lowest ``poly_id``).

    ``points`` has ``pid + [px, py]``; ``polygons`` has ``poly_id`` and a polygon
    column.  Returns ``pid + [poly_id]`` for points inside some polygon only.

    Polygons are cut into low horizontal bands that hold only the ring edges
    reaching them.  A point meets the polygons of its band and grid column, and
    the parity test needs no other edges, so its cost doesn't grow with the
    length of an outline.
    """
    pid = list(pid)
    pts = points.select(*pid, "px", "py").where(F.col("px").isNotNull() & F.col("py").isNotNull())
    outlines = polygons.select(F.col(poly_id).alias("_pid"), ring_edges(geom).alias("_edges"))
    outlines = outlines.select(
        "_pid",
        "_edges",
        F.array_min(F.transform("_edges", lambda e: e["a"]["x"])).alias("x0"),
        F.array_max(F.transform("_edges", lambda e: e["a"]["x"])).alias("x1"),
        F.array_min(F.transform("_edges", lambda e: e["a"]["y"])).alias("y0"),
        F.array_max(F.transform("_edges", lambda e: e["a"]["y"])).alias("y1"),
    ).where(F.col("x0").isNotNull())
    stats = outlines.agg(F.avg(F.col("x1") - F.col("x0")), F.avg(F.col("y1") - F.col("y0")), F.avg(F.size("_edges"))).first()
    width = F.lit(float(cell or max(stats[0] or 1.0, 1.0)))
    # About as many bands as leave a handful of edges in each.
    height = F.lit(max((stats[1] or 1.0) / min(max((stats[2] or 1.0) / 8, 1.0), 512.0), 1e-3))
    edges = outlines.select("_pid", "x0", "x1", F.explode("_edges").alias("_e"))
    low, high = F.least("_e.a.y", "_e.b.y"), F.greatest("_e.a.y", "_e.b.y")
    bands = (
        edges.withColumn("gy", F.explode(F.sequence(F.floor(low / height), F.floor(high / height))))
        .groupBy("_pid", "gy")
        .agg(F.collect_list("_e").alias("_edges"), F.first("x0").alias("x0"), F.first("x1").alias("x1"))
        .withColumn("gx", F.explode(F.sequence(F.floor(F.col("x0") / width), F.floor(F.col("x1") / width))))
    )
    placed = pts.withColumn("gx", F.floor(F.col("px") / width)).withColumn("gy", F.floor(F.col("py") / height))
    inside = placed.join(bands, ["gx", "gy"]).where(F.col("px").between(F.col("x0"), F.col("x1")) & inside_edges(F.col("_edges"), "px", "py"))
    return inside.groupBy(*pid).agg(F.min("_pid").alias(poly_id))
