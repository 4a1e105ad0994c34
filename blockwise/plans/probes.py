"""Queries over ``probe_values`` (probe_id, v, site), a small fixed set of points on the integer
line, alone or against ``readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockwise.functions.search import LITERAL_ARRAY_LIMIT
from blockwise.operators import distances
from blockwise.session import table

CLOSE_PAIRS_D = 100


def probes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "probe_values")


PAIR_DISTANCES_SQL = """
SELECT a.probe_id AS id_a, b.probe_id AS id_b, abs(a.v - b.v) AS distance
FROM probe_values a JOIN probe_values b ON a.probe_id < b.probe_id
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
"""


def pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every unordered pair of probes with a value, once, with their distance."""
    return distances.pair_distances(probes(spark, folder), "v", "probe_id")


CLOSE_PAIRS_SQL = f"""
SELECT a.probe_id AS id_a, b.probe_id AS id_b, abs(a.v - b.v) AS distance
FROM probe_values a JOIN probe_values b ON a.probe_id < b.probe_id AND abs(a.v - b.v) <= {CLOSE_PAIRS_D}
WHERE a.v IS NOT NULL AND b.v IS NOT NULL
"""


def close_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of probes within distance 100 of each other."""
    return distances.close_pairs(probes(spark, folder), CLOSE_PAIRS_D, "v", "probe_id")


PROBE_ECCENTRICITY_SQL = """
SELECT probe_id, greatest(v - min(v) OVER (), max(v) OVER () - v) AS eccentricity
FROM probe_values WHERE v IS NOT NULL
"""


def probe_eccentricity(spark: SparkSession, folder: str) -> DataFrame:
    """For each probe with a value, the distance to the farthest other probe."""
    return distances.eccentricity(probes(spark, folder), "v", "probe_id")


CROSS_GROUP_DISTANCES_SQL = """
WITH s AS (SELECT site, min(v) AS lo, max(v) AS hi FROM probe_values WHERE v IS NOT NULL GROUP BY site)
SELECT a.site AS site_a, b.site AS site_b, greatest(a.hi - b.lo, b.hi - a.lo) AS max_distance
FROM s a JOIN s b ON a.site < b.site
"""


def cross_group_distances(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of sites, the largest distance between a probe of each."""
    out = distances.cross_group_distances(probes(spark, folder), "site", "v")
    return out.select(F.col("g_a").alias("site_a"), F.col("g_b").alias("site_b"), "max_distance")


NEAREST_PROBE_SQL = """
WITH r AS (SELECT reading_id, v, row_number() OVER () AS rid FROM readings WHERE v IS NOT NULL),
p AS (SELECT probe_id, v FROM probe_values WHERE v IS NOT NULL)
SELECT reading_id, probe_id, distance FROM (
  SELECT r.reading_id, p.probe_id, abs(r.v - p.v) AS distance,
         row_number() OVER (PARTITION BY r.rid ORDER BY abs(r.v - p.v), p.v, p.probe_id) AS rk
  FROM r, p
) WHERE rk = 1
"""


def nearest_probe(spark: SparkSession, folder: str) -> DataFrame:
    """For each reading with a value, the probe closest to it.

    The probe set is fixed and small (its size is checked), so its sorted values go into the
    plan and each reading finds its two neighbours by binary search.
    """
    p = probes(spark, folder).where(F.col("v").isNotNull())
    if p.count() > LITERAL_ARRAY_LIMIT:
        raise ValueError("probe set too large to hold in the plan")
    points = [(r["v"], r["probe_id"]) for r in p.select("v", "probe_id").collect()]
    r = table(spark, folder, "readings").where(F.col("v").isNotNull()).select("reading_id", "v")
    if not points:
        return r.select("reading_id", F.lit(None).cast("long").alias("probe_id"),
                        F.lit(None).cast("long").alias("distance")).limit(0)
    found = distances.nearest_point(r, points, "v")
    return found.select("reading_id", F.col("point_id").alias("probe_id"), "distance")
