"""Funding views: institutes that pay for others' awards, and whole projects per concept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.plans.tags import valid_concepts

# One paying institute of an award: code, amount and an optional closing backslash.
PAYER_RE = r"\A([^:]+):([0-9]+)\\?\z"


def cofunding_by_institute(awards: DataFrame) -> DataFrame:
    """Awards and amounts per (fy, administering institute, paying institute).

    Items of ``funding_ics`` in another form than ``code:amount`` are ignored. A repeated
    item counts its amount each time and its award once. The first aggregation is per
    award, so a very common institute is summed before the last shuffle.
    """
    items = awards.select("application_id", "fy", "administering_ic", F.explode("funding_ics").alias("item")).filter(
        F.col("item").rlike(PAYER_RE))
    keys = ["fy", "administering_ic", "payer"]
    per_award = items.select("application_id", "fy", "administering_ic", F.regexp_extract("item", PAYER_RE, 1).alias("payer"),
                             F.regexp_extract("item", PAYER_RE, 2).cast("decimal(28,2)").alias("amount")
                             ).groupBy("application_id", *keys).agg(F.sum("amount").alias("amount"))
    return per_award.groupBy(*keys).agg(F.count(F.lit(1)).alias("awards"),
                                        F.sum("amount").cast("decimal(38,2)").alias("amount"))


def project_funding_by_term(awards: DataFrame, projects: DataFrame, core: Column, tags: DataFrame) -> DataFrame:
    """Projects carrying each concept, how many of them continued, and their whole cost.

    A project carries the concepts of all its awards and counts fully, once, for each.
    """
    members = awards.filter(F.col("full_project_num").isNotNull()).select("application_id", core.alias("core"))
    carried = (valid_concepts(tags).select("application_id", "cui", "term").join(members, "application_id")
               .groupBy("core", "cui").agg(F.max("term").alias("term")))
    continued = F.count_if(F.col("n_years") >= 2)
    return carried.join(projects.select("core", "n_years", "total_cost"), "core").groupBy("cui").agg(
        F.max("term").alias("term"), F.count(F.lit(1)).alias("projects"), continued.alias("continued"),
        (continued / F.count(F.lit(1))).alias("continued_share"),
        F.sum("total_cost").cast("decimal(38,2)").alias("total_cost"))
