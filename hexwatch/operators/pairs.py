"""Distance and space-time self-joins as bucketed equi-joins.

Spark has no spatial index join: a bare distance predicate plans as a nested
loop.  Here points are embedded in Earth-centred Cartesian metres and each
axis is bucketed by the distance threshold; a close pair differs by at most
one bucket per axis, so one side is exploded to its 27 neighbour buckets and
joined on equality, then the exact haversine predicate is applied.  With a
time threshold the time axis is bucketed the same way (3 neighbours).

Counting works on *sites*: identical (place[, time]) rows are merged into one
weighted site first.  Pairs inside a site number w(w - 1)/2 and a close pair
of sites contributes w_a * w_b, so a hot intersection with m rows costs one
site instead of m(m - 1)/2 candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexwatch.functions.geo import cartesian, haversine_m
from hexwatch.operators.nearby import earlier_within, linking_pairs, near_pair_counts, near_pairs, weight_before

__all__ = [
    "close_pairs", "earlier_within", "linking_pairs", "near_pair_counts", "near_pairs", "near_places", "pair_count", "pair_count_grid",
    "rows_at_or_before", "sites", "time_band_counts", "weight_before", "with_epoch",
]

NEIGHBOURS_3D = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


# The times of all places together are cut into blocks of a week, so that no task holds them all.
ALL_TIMES_BLOCK_S = 7 * 86400


def with_epoch(df: DataFrame, dt: str = "dt", out: str = "t") -> DataFrame:
    """Add epoch seconds of an instant column."""
    return df.withColumn(out, F.unix_seconds(F.col(dt)))


def sites(df: DataFrame, with_time: bool, by: list[str] | None = None, t: str = "t") -> DataFrame:
    """Merge identical rows into weighted sites ``by..., lat, lon[, t], w``."""
    keys = [*(by or []), "lat", "lon"] + ([t] if with_time else [])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("w"))


def _bucket_keys(distance_m: float | None, time_s: int | None, lat="lat", lon="lon", t="t") -> dict[str, Column]:
    keys: dict[str, Column] = {}
    if distance_m is not None:
        x, y, z = cartesian(F.col(lat), F.col(lon))
        d = F.lit(float(distance_m))
        keys.update({"_bx": F.floor(x / d), "_by": F.floor(y / d), "_bz": F.floor(z / d)})
    if time_s is not None:
        keys["_bt"] = F.floor(F.col(t) / F.lit(int(time_s)))
    return keys


def _neighbour_offsets(distance_m, time_s) -> Column:
    space = NEIGHBOURS_3D if distance_m is not None else [(0, 0, 0)]
    times = (-1, 0, 1) if time_s is not None else (0,)
    return F.array(
        *[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"), F.lit(d).alias("d"))
            for a, b, c in space
            for d in times
        ]
    )


def close_pairs(
    left: DataFrame,
    distance_m: float | None,
    time_s: int | None,
    by: list[str] | None = None,
    order_cols: list[str] | None = None,
    right: DataFrame | None = None,
    lat: str = "lat",
    lon: str = "lon",
    t: str = "t",
) -> DataFrame:
    """Pairs of rows within ``distance_m`` (haversine) and ``time_s`` (|dt|), both inclusive.

    Self-join (``right`` None): each unordered pair appears once, ordered by
    ``order_cols`` compared as a tuple (a < b).  Output columns are the input
    columns suffixed ``_a`` and ``_b`` plus ``distance_m`` and ``gap_s``.
    Either threshold may be None to drop that predicate.
    """
    by = list(by or [])
    other = left if right is None else right
    keys = _bucket_keys(distance_m, time_s, lat, lon, t)
    key_names = list(keys)
    payload = [c for c in left.columns if c not in by]
    a = left.withColumns(keys).select(*by, *key_names, *[F.col(c).alias(c + "_a") for c in payload])
    b = other.withColumns(keys).withColumn("_off", F.explode(_neighbour_offsets(distance_m, time_s)))
    shifted = {}
    for name, field in (("_bx", "a"), ("_by", "b"), ("_bz", "c"), ("_bt", "d")):
        if name in keys:
            shifted[name] = F.col(name) + F.col("_off." + field)
    payload_b = [c for c in other.columns if c not in by]
    b = b.withColumns(shifted).select(*by, *key_names, *[F.col(c).alias(c + "_b") for c in payload_b])
    joined = a.join(b, [*by, *key_names]).drop(*key_names)
    cond = F.lit(True)
    if right is None:
        cols = order_cols or payload
        cond = F.struct(*[F.col(c + "_a") for c in cols]) < F.struct(*[F.col(c + "_b") for c in cols])
    dist = haversine_m(F.col(lat + "_a"), F.col(lon + "_a"), F.col(lat + "_b"), F.col(lon + "_b"))
    out = joined.filter(cond).withColumn("distance_m", dist)
    if distance_m is not None:
        out = out.filter(F.col("distance_m") <= F.lit(float(distance_m)))
    if t + "_a" in out.columns and t + "_b" in out.columns:
        out = out.withColumn("gap_s", F.abs(F.col(t + "_a") - F.col(t + "_b")))
        if time_s is not None:
            out = out.filter(F.col("gap_s") <= F.lit(int(time_s)))
    return out


def _pairs_among(n: str) -> Column:
    """Unordered pairs among ``n`` rows, as a whole number."""
    return F.shiftright(F.col(n).cast("long") * (F.col(n) - 1), 1)


def rows_at_or_before(hist: DataFrame, asks: DataFrame, keys: list[str], block_s: int | None = None,
                      out: str = "rows_before") -> DataFrame:
    """Answer each ask ``keys..., g, t, ...`` with the rows of group g at or before second t.

    ``hist`` holds ``keys..., g, t, h`` (h rows of g at second t, one row per
    distinct second).  The asks are merged into each group's ordered times
    with no rows of their own and read the running count.  Without ``block_s`` a window holds one
    group's distinct seconds, which a bounded time window (such as a lookback)
    bounds.  With ``block_s`` each group's time axis is cut into blocks and
    the totals of earlier blocks are added, so a window holds one block of
    one group (bounded by its distinct seconds, however hot the place) or one
    group's block totals (bounded by the span over the block length).
    """
    keys = list(keys)
    blocked = block_s is not None
    block = max(int(block_s), 1) if blocked else 1

    def blk(c: Column) -> Column:
        return F.floor(c / block) if blocked else F.lit(0).cast("long")

    extra = [c for c in asks.columns if c not in (*keys, "g", "t")]
    data = hist.withColumn("_blk", blk(F.col("t")))
    data = data.select(*keys, "g", "_blk", "t", F.col("h").cast("long").alias("h"), F.lit(0).alias("_q"),
                       *[F.lit(None).cast(asks.schema[c].dataType).alias(c) for c in extra])
    asked = asks.withColumn("_blk", blk(F.col("t"))).select(
        *keys, "g", "_blk", "t", F.lit(0).cast("long").alias("h"), F.lit(1).alias("_q"), *extra
    )
    w_last = Window.partitionBy(*keys, "g", "_blk").orderBy("t", "_q").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = data.unionByName(asked).withColumn("_seen", F.sum("h").over(w_last)).filter(
        F.col("_q") == 1
    )
    if blocked:
        totals = hist.groupBy(*keys, "g", blk(F.col("t")).alias("_blk")).agg(F.sum("h").alias("_tot"))
        asked_blocks = asked.select(*keys, "g", "_blk").distinct()
        w_blk = Window.partitionBy(*keys, "g").orderBy("_blk", F.desc("_asked")).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        before = totals.select(*keys, "g", "_blk", "_tot", F.lit(0).alias("_asked")).unionByName(
            asked_blocks.select(*keys, "g", "_blk", F.lit(None).cast("long").alias("_tot"), F.lit(1).alias("_asked"))
        ).withColumn("_before", F.coalesce(F.sum("_tot").over(w_blk), F.lit(0))).filter(F.col("_asked") == 1)
        inside = inside.join(before.select(*keys, "g", "_blk", "_before"), [*keys, "g", "_blk"])
    else:
        inside = inside.withColumn("_before", F.lit(0).cast("long"))
    return inside.select(
        *keys, "g", "t", *extra, (F.col("_before") + F.coalesce(F.col("_seen"), F.lit(0))).cast("long").alias(out)
    )


def time_band_counts(hist: DataFrame, group_pairs: DataFrame | None, time_s: int | str, keys: list[str],
                     pair_keys: list[str] | None = None, block_s: int | None = None) -> DataFrame:
    """Pairs within ``time_s`` seconds, per ``keys``, from weighted time histograms.

    ``hist`` holds ``keys..., g, t, h``: h rows of group g at second t (one
    row per distinct (keys, g, t)).  Counted are pairs inside a group and,
    when ``group_pairs`` (``pair_keys..., ga, gb``, each unordered pair once)
    is given, pairs across the two groups of every listed pair.
    ``pair_keys`` (default ``keys``) is a prefix of ``keys`` when the same
    pairs hold for every value of the remaining keys (e.g. replicates).
    ``time_s`` is a number of seconds or the name of a key column holding it,
    so several thresholds can be counted in one plan.

    Nothing is enumerated pairwise.  Every count is a difference of running
    counts C_g(x) = rows of g at or before second x (``rows_at_or_before``):
    a time t of g adds h (C_g(t + s) - C_g(t)) + h (h - 1) / 2 pairs inside
    g, and a time t of ga adds h (C_gb(t + s) - C_gb(t - s - 1)) pairs
    across.  ``block_s`` bounds the windows for unbounded time spans.
    """
    keys = list(keys)
    s_col = F.col(time_s) if isinstance(time_s, str) else F.lit(int(time_s))
    ask_self = F.explode(F.array(
        F.struct(s_col.cast("long").alias("d"), F.lit(1).alias("s")),
        F.struct(F.lit(0).cast("long").alias("d"), F.lit(-1).alias("s")),
    ))
    asks = hist.select(*keys, "g", "t", "h", ask_self.alias("_x"))
    if group_pairs is not None:
        pk = keys if pair_keys is None else list(pair_keys)
        gp = group_pairs.select(*pk, F.col("ga").alias("g"), "gb")
        ask_other = F.explode(F.array(
            F.struct(s_col.cast("long").alias("d"), F.lit(1).alias("s")),
            F.struct((-s_col - 1).cast("long").alias("d"), F.lit(-1).alias("s")),
        ))
        cross = hist.join(gp, [*pk, "g"]).select(*keys, F.col("gb").alias("g"), "t", "h", ask_other.alias("_x"))
        asks = asks.unionByName(cross)
    asks = asks.select(*keys, "g", (F.col("t") + F.col("_x.d")).alias("t"), (F.col("h") * F.col("_x.s")).alias("_w"))
    answered = rows_at_or_before(hist.select(*keys, "g", "t", "h"), asks, keys, block_s).select(
        *keys, (F.col("_w") * F.col("rows_before")).alias("c")
    )
    same_second = hist.select(*keys, _pairs_among("h").alias("c"))
    parts = answered.unionByName(same_second)
    total = F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("pairs")
    return parts.groupBy(*keys).agg(total) if keys else parts.agg(total)


def near_places(points: DataFrame, distance_m: float) -> DataFrame:
    """``g, gb``: every place of ``points`` with each place within the distance, itself included."""
    places = points.select("lat", "lon").distinct()
    pairs = close_pairs(places, distance_m, None, order_cols=["lat", "lon"])
    a = F.struct(F.col("lat_a").alias("lat"), F.col("lon_a").alias("lon"))
    b = F.struct(F.col("lat_b").alias("lat"), F.col("lon_b").alias("lon"))
    near = pairs.select(a.alias("g"), b.alias("gb")).unionByName(pairs.select(b.alias("g"), a.alias("gb")))
    return near.unionByName(places.select(F.struct("lat", "lon").alias("g"), F.struct("lat", "lon").alias("gb")))


def pair_count(
    points: DataFrame,
    distance_m: float | None,
    time_s: int | None,
    by: list[str] | None = None,
    t: str = "t",
    block_s: int | None = None,
) -> DataFrame:
    """Number of unordered row pairs within the thresholds, per ``by`` group.

    Rows at the same place (and second, with a time threshold) pair with each
    other; copies count.  They are merged into weighted sites, which are counted
    within blocks of space and time (``near_pair_counts``); without a distance,
    times are counted by ``time_band_counts``.
    Returns ``by..., pairs``; groups with no pair are absent (one row, 0 or
    more, when ``by`` is empty).  Pass ``block_s`` when the points span an
    unbounded time range; it sets how long the blocks are.
    """
    by = list(by or [])
    if distance_m is None:
        hist = points.groupBy(*by, t).agg(F.count(F.lit(1)).alias("h")).select(
            *by, F.lit(0).alias("g"), F.col(t).alias("t"), "h"
        )
        out = time_band_counts(hist, None, int(time_s), by, block_s=block_s or ALL_TIMES_BLOCK_S)
        return out.filter(F.col("pairs") > 0) if by else out
    second = F.lit(0) if time_s is None else F.col(t)
    at = points.groupBy(*by, "lat", "lon", second.cast("long").alias("t")).agg(F.count(F.lit(1)).alias("w"))
    out = near_pair_counts(at, distance_m, int(time_s or 0), by, block_s)
    if not by:
        return out
    return out.filter(F.col("pairs") > 0)


def pair_count_grid(points: DataFrame, distances: list[float], times_s: list[int], by: list[str] | None = None,
                    t: str = "t") -> dict[str, DataFrame]:
    """Pair counts for every threshold of a grid.

    Returns frames ``spatial`` (by..., d, pairs), ``temporal`` (by..., s,
    pairs) and ``observed`` (by..., d, s, pairs).  Close places are found by
    one join at the widest distance, and narrower distances are conditional
    sums over it.  Time-close pairs are counted from running sums per
    threshold (``time_band_counts``), so no pair of times is enumerated.
    """
    by = list(by or [])
    dmax = max(distances)
    places = points.groupBy(*by, "lat", "lon").agg(F.count(F.lit(1)).alias("w"))
    place_pairs = close_pairs(places, dmax, None, by=by, order_cols=["lat", "lon"]).cache()
    within = places.groupBy(*by).agg(F.sum(_pairs_among("w")).alias("p"))

    spatial_parts = []
    for d in distances:
        cross = place_pairs.filter(F.col("distance_m") <= d).groupBy(*by).agg(
            F.sum(F.col("w_a") * F.col("w_b")).alias("p")
        )
        spatial_parts.append(within.unionByName(cross).select(*by, F.lit(d).alias("d"), "p"))
    spatial = _union(spatial_parts).groupBy(*by, "d").agg(F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("pairs"))

    thresholds = F.array(*[F.lit(int(x)) for x in times_s])
    times = points.groupBy(*by, t).agg(F.count(F.lit(1)).alias("h")).select(
        *by, F.lit(0).alias("g"), F.col(t).alias("t"), "h", F.explode(thresholds).alias("s")
    )
    temporal = time_band_counts(times, None, "s", [*by, "s"], block_s=ALL_TIMES_BLOCK_S)

    combos = F.explode(F.array(*[
        F.struct(F.lit(float(d)).alias("d"), F.lit(int(x)).alias("s")) for d in distances for x in times_s
    ]))
    hist = points.groupBy(*by, "lat", "lon", t).agg(F.count(F.lit(1)).alias("h")).select(
        *by, F.struct("lat", "lon").alias("g"), F.col(t).alias("t"), "h", combos.alias("_c")
    ).select(*by, F.col("_c.d").alias("d"), F.col("_c.s").alias("s"), "g", "t", "h")
    gp = place_pairs.select(
        *by, "distance_m", F.struct(F.col("lat_a").alias("lat"), F.col("lon_a").alias("lon")).alias("ga"),
        F.struct(F.col("lat_b").alias("lat"), F.col("lon_b").alias("lon")).alias("gb"), combos.alias("_c"),
    ).select(*by, F.col("_c.d").alias("d"), F.col("_c.s").alias("s"), "distance_m", "ga", "gb").filter(
        F.col("distance_m") <= F.col("d")
    )
    observed = time_band_counts(hist, gp, "s", [*by, "d", "s"])
    return {"spatial": spatial, "temporal": temporal, "observed": observed}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
