"""One-to-one reconciliation of encounters with their member's claims.

Matching runs in stages of increasing date difference, starting with the same day. At each
difference, same-provider matches come before any-provider matches. Within a stage, encounters are
processed in id order and each is assigned the smallest unassigned claim id.

Members compete for a claim only if its versions reference different members, so the data splits
into independent connected components. A normal-sized component is matched in one pass inside a
task. An oversized one, such as a catch-all member that skews the data, is matched one stage at a
time across the cluster until the remainder fits in a task.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    unix_date,
)
from pyspark.sql.pandas.types import from_arrow_schema

from caremill.operators.components import with_component
from caremill.operators.joins import lookup_join, union_all
from caremill.operators.nearest_days import nearest_days
from caremill.operators.pairing import pair_in_order
from caremill.plans.matching import greedy
from caremill.scratch import materialize
from caremill.session import ship_module_to_executors

MAX_ROWS_IN_TASK = 200_000

ship_module_to_executors(greedy)


def assign_claims(encounters: DataFrame, claims: DataFrame, max_days: int) -> DataFrame:
    """Return every encounter with its assigned claim, if any, dated at most ``max_days`` away."""
    stages = [
        (days, same_npi) for days in range(max_days + 1) for same_npi in (True, False)
    ]
    visits = encounters.selectExpr(
        "member_id", "encounter_dos AS day", "encounter_npi AS npi", "encounter_id"
    ).dropna(subset=["member_id", "day"])
    candidates = claims.selectExpr(
        "member_id",
        "service_start_date AS day",
        "get(rendering_provider_npi, 0) AS npi",
        "claim_id",
    ).dropna(subset=["member_id", "day"])

    assignments = []
    for days in range(max_days + 1):
        rows = _union_with_components(visits, candidates, max_days)
        component_sizes = rows.groupBy("component").count()
        oversized = materialize(component_sizes.where(col("count") > MAX_ROWS_IN_TASK))
        normal_rows = lookup_join(rows, oversized, ["component"], "left_anti")
        assignments.append(_assign_per_partition(normal_rows, stages))
        if oversized.isEmpty():
            break
        skewed_rows = lookup_join(rows, oversized, ["component"], "left_semi").drop(
            "component"
        )
        visits = skewed_rows.where(isnull("claim_id")).drop("claim_id")
        candidates = skewed_rows.where(isnotnull("claim_id")).drop("encounter_id")
        for same_npi in (True, False):
            matches = _match_stage(visits, candidates, days, same_npi)
            assignments.append(matches)
            visits = lookup_join(visits, matches, ["encounter_id"], "left_anti")
            candidates = lookup_join(candidates, matches, ["claim_id"], "left_anti")
        visits = materialize(_filter_within_window(visits, candidates, max_days))
    return encounters.select("encounter_id").join(
        union_all(assignments), "encounter_id", "left"
    )


def _filter_within_window(
    rows: DataFrame, other_rows: DataFrame, max_days: int
) -> DataFrame:
    """Keep rows whose member has a row in ``other_rows`` at most ``max_days`` away."""
    days_diff = least(datediff("day", "day_before"), datediff("day_after", "day"))
    days_in_window = nearest_days(rows, other_rows, ["member_id"]).where(
        col("on_day") | (days_diff <= max_days)
    )
    return lookup_join(rows, days_in_window, ["member_id", "day"], "left_semi")


def _union_with_components(
    visits: DataFrame, candidates: DataFrame, max_days: int
) -> DataFrame:
    """Union encounters with the claims in their date window and add each row's ``component``."""
    claims_in_window = _filter_within_window(candidates, visits, max_days).distinct()
    rows = materialize(visits.unionByName(claims_in_window, allowMissingColumns=True))
    shared_claims = (
        rows.groupBy("claim_id")
        .agg(F.min("member_id").alias("a"), F.max("member_id").alias("last"))
        .where(col("a") != col("last"))
    )
    edges = lookup_join(rows, shared_claims, ["claim_id"], "inner").selectExpr(
        "a", "member_id AS b"
    )
    return with_component(rows, "member_id", edges)


def _assign_per_partition(rows: DataFrame, stages: list[greedy.Stage]) -> DataFrame:
    return (
        rows.select(
            "component",
            "member_id",
            unix_date("day"),
            "npi",
            "encounter_id",
            "claim_id",
        )
        .repartition("component")
        .sortWithinPartitions("component", "encounter_id", "claim_id")
        .mapInArrow(
            partial(greedy.settle_groups, stages=stages),
            from_arrow_schema(greedy.RESULT),
        )
    )


def _match_stage(
    visits: DataFrame, candidates: DataFrame, days: int, same_npi: bool
) -> DataFrame:
    join_keys = ["member_id", "day", "npi"] if same_npi else ["member_id", "day"]
    encounter_ids = visits.dropna(subset=join_keys).select(
        *join_keys, col("encounter_id").alias("taker")
    )
    visit_days = array_distinct(array(date_sub("day", days), date_add("day", days)))
    shifted_claims = candidates.withColumn("day", explode(visit_days))
    shifted_claims = lookup_join(
        shifted_claims,
        encounter_ids.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    claim_ids = materialize(
        shifted_claims.select(*join_keys, col("claim_id").alias("item")).distinct()
    )
    pairs = pair_in_order(encounter_ids, claim_ids, join_keys).toDF(
        "encounter_id", "claim_id"
    )
    stage_columns = {"days_diff": lit(days).cast("bigint"), "same_npi": lit(same_npi)}
    return materialize(pairs.withColumns(stage_columns))
