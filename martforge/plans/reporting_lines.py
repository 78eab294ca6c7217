"""Management chains of the staff sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.changes import latest_per_key
from martforge.operators.ordered import checkpoint
from martforge.sources import read_table
from martforge.sources.landed import parse_staff_sheet, staff_sheet_lines


def managers(landed: DataFrame) -> DataFrame:
    """Everyone named in the staff sheet with the manager on their latest line: ``person``, ``manager``.

    People are told apart by full name, as the sheet names managers in no other
    way. ``manager`` is NULL for people without a line and for those who name themselves.
    """
    lines = parse_staff_sheet(staff_sheet_lines(landed), F.col("full_name"))
    latest = latest_per_key(lines.where(F.col("full_name").isNotNull()), ["full_name"],
                            [F.col("start_date"), F.col("source"), F.col("line_no")], ["manager_name"])
    own = latest.select(F.col("full_name").alias("person"), F.nullif("manager_name", "full_name").alias("manager"))
    named = lines.where(F.col("manager_name").isNotNull()).select(F.col("manager_name").alias("person")).distinct()
    return own.unionByName(named.join(own, "person", "left_anti"), allowMissingColumns=True)


def reporting_lines(people: DataFrame) -> DataFrame:
    """The chain of managers above each person and the number of people below, from ``person`` and ``manager``.

    Every pass doubles the distance that all chains are followed, so a chain of a
    million managers takes twenty passes. After a pass each row holds the manager
    ``2^k`` steps up (``up``), the last one before that (``top``, ``steps`` up), the
    people less than ``2^k`` steps below and the first name in that part of the chain.

    Chains that run in a circle never end. Once the set of people who are somebody's
    ``up`` stops shrinking, it consists of the circles. Everyone whose chain leads
    into a circle reports to all of its members.

    Columns: ``person``, ``manager``, ``n_levels``, ``top_manager``, ``n_direct``,
    ``n_reports``. The two about the chain's end are NULL if it has none.
    """
    direct = people.where(F.col("manager").isNotNull()).groupBy(F.col("manager").alias("person")).agg(F.count(F.lit(1)).alias("n_direct"))
    chains = checkpoint(people.select("person", F.col("manager").alias("up"), F.col("person").alias("top"), F.lit(0).alias("steps"),
                                      F.lit(1).cast("long").alias("below"), F.col("person").alias("first_name"),
                                      F.lit(True).alias("changed")))
    reach, targets = 1, None
    while True:
        going = chains.where(F.col("up").isNotNull())
        state = going.agg(F.count_distinct("up").alias("targets"), F.count_if("changed").alias("changed")).first()
        if state["targets"] == 0 or (state["targets"] == targets and not state["changed"]):
            break
        targets = state["targets"]
        above = chains.select(F.col("person").alias("up"), F.struct("up", "top", "steps", "first_name").alias("next"))
        more = going.groupBy(F.col("up").alias("person")).agg(F.sum("below").alias("more"))
        first = F.least("first_name", "next.first_name")
        chains = checkpoint(chains.join(above, "up", "left").join(more, "person", "left").select(
            "person", F.col("next.up").alias("up"), F.coalesce("next.top", "top").alias("top"),
            F.coalesce(F.col("next.steps") + reach, "steps").alias("steps"),
            (F.col("below") + F.coalesce("more", F.lit(0))).alias("below"), first.alias("first_name"),
            (first < F.col("first_name")).alias("changed")))
        reach *= 2

    # every member of a circle knows the first name in it, which stands for the circle
    circling = chains.where(F.col("up").isNotNull())
    members = circling.select(F.col("up").alias("person")).distinct().join(chains.select("person", "first_name"), "person")
    sizes = (circling.select("up").join(members.toDF("up", "circle"), "up").groupBy("circle").agg(F.count(F.lit(1)).alias("everyone")))
    in_circle = members.join(sizes, members["first_name"] == sizes["circle"]).select("person", "everyone")
    ends = F.col("up").isNull()
    return (people.join(chains, "person").join(direct, "person", "left").join(in_circle, "person", "left").select(
        "person", "manager", F.when(ends, F.col("steps")).alias("n_levels"),
        F.when(ends & (F.col("steps") > 0), F.col("top")).alias("top_manager"),
        F.coalesce("n_direct", F.lit(0)).alias("n_direct"), (F.coalesce("everyone", "below") - 1).alias("n_reports")))


def reporting_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_lines(checkpoint(managers(read_table(spark, data_dir, "landed_lines"))))
