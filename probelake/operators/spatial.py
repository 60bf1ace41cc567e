"""Spatial views of a wafer: bin histograms, coarse fail maps, radial zones and
failure-pattern labels.

Each is one window over ``(lot_id, wafer_id)`` (when the wafer's extent is
needed) followed by aggregates keyed by the wafer, which reuse the window's
partitioning: a single shuffle of the die rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.operators.features import PASS_BIN, with_wafer_extent
from probelake.sources.schemas import WAFER_KEY


def majority_bin(die: DataFrame) -> DataFrame:
    """Most common bin per wafer (lowest bin on ties), with the histogram as a map and as JSON."""
    counts = die.groupBy(*WAFER_KEY, "bin").agg(F.count(F.lit(1)).alias("n"))
    per_wafer = counts.groupBy(*WAFER_KEY).agg(
        F.max(F.struct(F.col("n"), (-F.col("bin")).alias("neg_bin"))).alias("top"),
        F.array_sort(F.collect_list(F.struct("bin", "n"))).alias("entries"),
    )
    return per_wafer.select(
        *WAFER_KEY,
        (-F.col("top.neg_bin")).cast("int").alias("majority_bin"),
        F.col("top.n").cast("long").alias("majority_count"),
        F.map_from_entries("entries").alias("bin_counts"),
        F.concat(
            F.lit("{"),
            F.array_join(
                F.transform("entries", lambda e: F.format_string('"%d":%d', e["bin"], e["n"])), ","
            ),
            F.lit("}"),
        ).alias("bin_json"),
    )


def wafer_map_vector(die: DataFrame, grid: int = 8) -> DataFrame:
    """Fail rate per cell of a ``grid`` x ``grid`` map of each wafer, row-major; NULL for an empty cell."""
    placed = with_wafer_extent(die).select(
        *WAFER_KEY,
        F.col("bin"),
        F.floor(F.col("die_x") * grid / (F.col("max_x") + 1)).cast("int").alias("cx"),
        F.floor(F.col("die_y") * grid / (F.col("max_y") + 1)).cast("int").alias("cy"),
    )
    cells = placed.groupBy(*WAFER_KEY, "cx", "cy").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("bin") != PASS_BIN).alias("fails")
    )
    per_wafer = cells.groupBy(*WAFER_KEY).agg(
        F.sum("n").cast("long").alias("die_total"),
        F.map_from_entries(
            F.collect_list(F.struct((F.col("cy") * grid + F.col("cx")).alias("i"), (F.col("fails") / F.col("n")).alias("r")))
        ).alias("rates"),
    )
    return per_wafer.select(
        *WAFER_KEY,
        "die_total",
        F.transform(F.sequence(F.lit(0), F.lit(grid * grid - 1)), lambda i: F.col("rates")[i]).alias("fail_map"),
    )


def radial_zone_yield(die: DataFrame, devices: DataFrame, ring_mm: float = 2.0, center_area: float = 0.2) -> DataFrame:
    """Yield of the outer ring (``ring_mm`` wide) and of the central share ``center_area`` of wafer area.

    Die positions are placed in millimetres from the device's grid and die size;
    die of devices without geometry are skipped.
    """
    geo = devices.select("device", "grid_cols", "grid_rows", "die_width_mm", "die_height_mm", "wafer_diameter_mm")
    w, h = F.col("die_width_mm"), F.col("die_height_mm")
    px = (F.col("die_x") + 0.5) * w - F.col("grid_cols") * w / 2
    py = (F.col("die_y") + 0.5) * h - F.col("grid_rows") * h / 2
    radius = F.col("wafer_diameter_mm") / 2
    far_corner = F.sqrt((F.abs(F.col("px")) + w / 2) ** 2 + (F.abs(F.col("py")) + h / 2) ** 2)
    placed = die.join(geo, "device").withColumns({"px": px, "py": py})
    flagged = placed.select(
        *WAFER_KEY,
        (F.col("bin") == PASS_BIN).alias("ok"),
        (far_corner > radius - ring_mm).alias("ring"),
        (F.sqrt(F.col("px") ** 2 + F.col("py") ** 2) <= radius * F.sqrt(F.lit(center_area))).alias("center"),
    )
    agg = flagged.groupBy(*WAFER_KEY).agg(
        F.count_if("ring").cast("long").alias("ring_total"),
        F.count_if(F.col("ring") & F.col("ok")).alias("ring_ok"),
        F.count_if("center").cast("long").alias("center_total"),
        F.count_if(F.col("center") & F.col("ok")).alias("center_ok"),
    )
    return agg.select(
        *WAFER_KEY,
        "ring_total",
        F.try_divide(F.col("ring_ok").cast("double"), F.col("ring_total").cast("double")).alias("ring_yield"),
        "center_total",
        F.try_divide(F.col("center_ok").cast("double"), F.col("center_total").cast("double")).alias("center_yield"),
    )


def spatial_pattern(die: DataFrame, min_contrast: float = 0.15, min_fails: int = 8) -> DataFrame:
    """Label each wafer's failure pattern and give a confidence in [0, 1].

    Positions are normalised to the wafer's extent, so a die's radius is 0 at the
    centre and about 1 at the rim. Per wafer the job measures how much more often
    die fail in each zone than elsewhere:

    * ``edge``: the outer band (radius above 0.85) against the rest;
    * ``center``: the core (radius below 0.35) against the rest;
    * ``ring``: the band 0.5 to 0.75 against the rest;
    * ``quadrant``: the worst quadrant against the other three;
    * ``scratch``: failing die lying on one line in any direction, from the
      eigenvalues of their coordinate covariance (full score from ten die).

    The strongest contrast names the pattern when it reaches ``min_contrast`` and
    the wafer has at least ``min_fails`` failing die; otherwise the wafer is
    ``random``. The confidence is the winning contrast, capped at 1 (for
    ``random``, one minus the strongest contrast).
    """
    placed = with_wafer_extent(die)
    cx, cy = F.col("max_x") / 2, F.col("max_y") / 2
    nx = (F.col("die_x") - cx) / (cx + 0.5)
    ny = (F.col("die_y") - cy) / (cy + 0.5)
    r = F.sqrt(nx**2 + ny**2)
    staged = placed.select(
        *WAFER_KEY,
        F.col("die_x").cast("double").alias("x"),
        F.col("die_y").cast("double").alias("y"),
        (F.col("bin") != PASS_BIN).alias("fail"),
        r.alias("r"),
        F.when(nx <= 0, F.when(ny <= 0, 1).otherwise(3)).otherwise(F.when(ny <= 0, 2).otherwise(4)).alias("q"),
    )

    aggs = [F.count(F.lit(1)).alias("n"), F.count_if("fail").alias("fails")]
    zones = {
        "edge": F.col("r") > 0.85,
        "center": F.col("r") < 0.35,
        "ring": (F.col("r") >= 0.5) & (F.col("r") <= 0.75),
    }
    for name, cond in zones.items():
        aggs += [F.count_if(cond).alias(f"{name}_n"), F.count_if(cond & F.col("fail")).alias(f"{name}_f")]
    for q in range(1, 5):
        aggs += [
            F.count_if(F.col("q") == q).alias(f"q{q}_n"),
            F.count_if((F.col("q") == q) & F.col("fail")).alias(f"q{q}_f"),
        ]
    fx = F.when(F.col("fail"), F.col("x"))
    fy = F.when(F.col("fail"), F.col("y"))
    aggs += [
        F.covar_pop(fx, fy).alias("_cov"),
        F.var_pop(fx).alias("_vx"),
        F.var_pop(fy).alias("_vy"),
    ]
    agg = staged.groupBy(*WAFER_KEY).agg(*aggs)
    # Collinearity of the failing die: 1 - (small / large eigenvalue) of their
    # coordinate covariance; 1 for die on one line of any direction, near 0 for
    # a round cloud.
    half_trace = (F.col("_vx") + F.col("_vy")) / 2
    spread = F.sqrt(((F.col("_vx") - F.col("_vy")) / 2) ** 2 + F.col("_cov") ** 2)
    agg = agg.withColumn(
        "fail_linearity",
        F.when(half_trace > 0, 1 - F.try_divide(half_trace - spread, half_trace + spread)),
    )

    def rate(f, n):
        return F.try_divide(F.col(f).cast("double"), F.col(n).cast("double"))

    def contrast(name):
        inside = rate(f"{name}_f", f"{name}_n")
        outside = F.try_divide(
            (F.col("fails") - F.col(f"{name}_f")).cast("double"), (F.col("n") - F.col(f"{name}_n")).cast("double")
        )
        return F.coalesce(inside - outside, F.lit(0.0))

    q_rates = [F.coalesce(rate(f"q{q}_f", f"q{q}_n"), F.lit(0.0)) for q in range(1, 5)]
    worst_q = F.greatest(*q_rates)
    others_mean = (q_rates[0] + q_rates[1] + q_rates[2] + q_rates[3] - worst_q) / 3
    scores = {
        "edge": contrast("edge"),
        "center": contrast("center"),
        "ring": contrast("ring"),
        "quadrant": worst_q - others_mean,
        "scratch": F.greatest(F.lit(0.0), (F.coalesce(F.col("fail_linearity"), F.lit(0.0)) - 0.9) / 0.1)
        * F.least(F.lit(1.0), F.col("fails") / 10.0),
    }
    ranked = F.array_sort(
        F.array(*[F.struct((-s).alias("neg"), F.lit(name).alias("pattern")) for name, s in scores.items()])
    )
    best = F.element_at(ranked, 1)
    best_score = -best["neg"]
    is_pattern = (best_score >= min_contrast) & (F.col("fails") >= min_fails)
    return agg.select(
        *WAFER_KEY,
        F.col("n").cast("long").alias("die_total"),
        F.col("fails").cast("long").alias("fail_total"),
        F.when(is_pattern, best["pattern"]).otherwise(F.lit("random")).alias("pattern_type"),
        F.when(is_pattern, F.least(F.lit(1.0), best_score))
        .otherwise(F.greatest(F.lit(0.0), 1.0 - F.greatest(best_score, F.lit(0.0))))
        .alias("pattern_confidence"),
        *[s.alias(f"{name}_score") for name, s in scores.items()],
    )


MAJORITY_BIN_SQL = """
WITH c AS (
  SELECT lot_id, wafer_id, device, bin, count(*) AS n FROM die_results GROUP BY ALL
)
SELECT lot_id, wafer_id, device,
       CAST(arg_max(bin, n * 1000000 - bin) AS INTEGER) AS majority_bin,
       max(n) AS majority_count,
       map(list(bin ORDER BY bin), list(n ORDER BY bin)) AS bin_counts,
       '{' || string_agg('"' || bin || '":' || n, ',' ORDER BY bin) || '}' AS bin_json
FROM c
GROUP BY lot_id, wafer_id, device
"""

WAFER_MAP_VECTOR_SQL = """
WITH p AS (
  SELECT lot_id, wafer_id, device, bin,
         CAST(floor(die_x * 8 / (max(die_x) OVER (PARTITION BY lot_id, wafer_id) + 1)) AS INTEGER) AS cx,
         CAST(floor(die_y * 8 / (max(die_y) OVER (PARTITION BY lot_id, wafer_id) + 1)) AS INTEGER) AS cy
  FROM die_results
), c AS (
  SELECT lot_id, wafer_id, device, cy * 8 + cx AS i, count(*) AS n,
         count(*) FILTER (WHERE bin <> 1) / count(*) AS r
  FROM p GROUP BY ALL
), w AS (
  SELECT lot_id, wafer_id, device, sum(n) AS die_total, map(list(i), list(r)) AS m FROM c GROUP BY ALL
)
SELECT lot_id, wafer_id, device, CAST(die_total AS BIGINT) AS die_total,
       list_transform(range(0, 64), lambda i: m[i]) AS fail_map
FROM w
"""

RADIAL_ZONE_YIELD_SQL = """
WITH p AS (
  SELECT r.lot_id, r.wafer_id, r.device, r.bin,
         d.die_width_mm AS w, d.die_height_mm AS h, d.wafer_diameter_mm / 2 AS rad,
         (r.die_x + 0.5) * d.die_width_mm - d.grid_cols * d.die_width_mm / 2 AS px,
         (r.die_y + 0.5) * d.die_height_mm - d.grid_rows * d.die_height_mm / 2 AS py
  FROM die_results r JOIN devices d ON r.device = d.device
), f AS (
  SELECT lot_id, wafer_id, device, bin = 1 AS ok,
         sqrt((abs(px) + w / 2) ** 2 + (abs(py) + h / 2) ** 2) > rad - 2 AS ring,
         sqrt(px ** 2 + py ** 2) <= rad * sqrt(0.2) AS center
  FROM p
)
SELECT lot_id, wafer_id, device,
       count(*) FILTER (WHERE ring) AS ring_total,
       CASE WHEN count(*) FILTER (WHERE ring) > 0
            THEN count(*) FILTER (WHERE ring AND ok) / count(*) FILTER (WHERE ring) END AS ring_yield,
       count(*) FILTER (WHERE center) AS center_total,
       CASE WHEN count(*) FILTER (WHERE center) > 0
            THEN count(*) FILTER (WHERE center AND ok) / count(*) FILTER (WHERE center) END AS center_yield
FROM f
GROUP BY ALL
"""
