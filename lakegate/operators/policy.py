"""Compile declared access rules into one policy row per zone.

A rule grants a principal a list of actions on a path pattern. Two pattern
shapes are accepted: ``zone/*`` (a shared zone) and
``zone/{entity_id}/*`` (an owner-scoped zone, where the second segment
names the owning identity). Principals are ``authenticated`` (any signed-in
identity) and ``entity:identity`` (the identity named by the owner
segment). Grants of rules on the same zone are unioned; anything else
denies by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.operators.joins import mark_bounded
from lakegate.schemas import POLICY

ACTIONS = ("read", "write", "delete")  # the three object actions a rule can grant
AUTHENTICATED = "authenticated"  # any signed-in identity
OWNER = "entity:identity"  # the identity named by the {entity_id} segment
SHARED_PATTERN = r"^([^/*{}]+)/\*\z"  # zone/*
OWNER_PATTERN = r"^([^/*{}]+)/\{entity_id\}/\*\z"  # zone/{entity_id}/*

MAX_ZONES = 10_000  # a policy larger than this is not a policy table


class PolicyError(ValueError):
    """The declared rules are invalid; no policy is produced."""


def _shape(rules: DataFrame) -> DataFrame:
    pat = F.col("path_pattern")
    return rules.select(
        "rule_id",
        "path_pattern",
        "principal",
        "actions",
        F.coalesce(
            F.nullif(F.regexp_extract(pat, SHARED_PATTERN, 1), F.lit("")),
            F.nullif(F.regexp_extract(pat, OWNER_PATTERN, 1), F.lit("")),
        ).alias("zone"),
        pat.rlike(OWNER_PATTERN).alias("owner_scoped"),
    )


def _rule_problem() -> F.Column:
    """The first thing wrong with one rule, NULL when it is valid."""
    allowed = F.array(*[F.lit(a) for a in ACTIONS])
    problem = (
        F.when(F.col("path_pattern").isNull() | F.col("zone").isNull(), F.lit("bad pattern"))
        .when(~F.coalesce(F.col("principal").isin(AUTHENTICATED, OWNER), F.lit(False)), F.lit("bad principal"))
        .when(F.col("actions").isNull(), F.lit("missing actions"))
        .when(F.size(F.array_except(F.col("actions"), allowed)) > 0, F.lit("unknown action"))
        .when((F.col("principal") == OWNER) & ~F.col("owner_scoped"), F.lit("owner grant on a shared pattern"))
    )
    return F.when(
        problem.isNotNull(), F.concat_ws(" ", F.col("rule_id").cast("string"), F.col("path_pattern"), F.lit(":"), problem)
    )


def _by_zone(rules: DataFrame) -> DataFrame:
    """One aggregation per zone: grants, shape, and every problem found."""
    shaped = _shape(rules).withColumn("problem", _rule_problem())
    grants = shaped.select("zone", "owner_scoped", "principal", "problem", F.explode_outer("actions").alias("action"))
    return grants.groupBy("zone").agg(
        F.bool_or("owner_scoped").alias("owner_scoped"),
        F.bool_and("owner_scoped").alias("_all_scoped"),
        F.array_sort(F.collect_set(F.when(F.col("principal") == AUTHENTICATED, F.col("action")))).alias(
            "authenticated_actions"
        ),
        F.array_sort(F.collect_set(F.when(F.col("principal") == OWNER, F.col("action")))).alias("owner_actions"),
        F.collect_set("problem").alias("_problems"),
    )


def _check(rows) -> None:
    bad = []
    for r in rows:
        bad += sorted(r._problems)
        if r.zone is not None and r.owner_scoped != r._all_scoped:
            bad.append(f"two pattern shapes for zone {r.zone}")
    if bad:
        raise PolicyError("invalid rules: " + "; ".join(bad[:10]))


def validate_rules(rules: DataFrame) -> None:
    """Raise PolicyError when any rule is invalid or a zone has two pattern shapes."""
    _check(_by_zone(rules).filter((F.size("_problems") > 0) | (F.col("owner_scoped") != F.col("_all_scoped"))).limit(10).collect())


def compile_policy_rows(rules: DataFrame) -> list[tuple]:
    """The validated policy as ``(zone, owner_scoped, authenticated_actions, owner_actions)`` tuples."""
    rows = _by_zone(rules).limit(MAX_ZONES + 1).collect()
    _check(rows)
    if len(rows) > MAX_ZONES:
        raise PolicyError(f"more than {MAX_ZONES} zones")
    return [(r.zone, r.owner_scoped, r.authenticated_actions, r.owner_actions) for r in rows]


def policy_frame(spark, rows: list[tuple]) -> DataFrame:
    """A driver-held policy table from validated rows, marked with its row bound."""
    return mark_bounded(spark.createDataFrame(rows, POLICY), len(rows))


def compile_policy(rules: DataFrame) -> DataFrame:
    """One row per zone: ``zone, owner_scoped, authenticated_actions, owner_actions``.

    Action lists are distinct and sorted ascending, empty when nothing is
    granted to that principal. Validation and compilation are one
    aggregation over the rules; any violation raises ``PolicyError`` and
    nothing is returned.
    """
    # The policy is configuration: once validated and proven small it is
    # published as a driver-held table, so every job broadcasts the same rows
    # and a stream keeps the rules it started with.
    return policy_frame(rules.sparkSession, compile_policy_rows(rules))


def policy_matrix(policy: DataFrame) -> DataFrame:
    """Zone x principal x action with ``allowed``.

    Principals: ``owner`` (only for owner-scoped zones), ``other_signed_in``
    and ``guest``. The owner holds both the shared and the owner grants.
    """
    principals = F.when(
        F.col("owner_scoped"), F.array(*[F.lit(p) for p in ("owner", "other_signed_in", "guest")])
    ).otherwise(F.array(F.lit("other_signed_in"), F.lit("guest")))
    rows = policy.select(
        "zone",
        "authenticated_actions",
        "owner_actions",
        F.explode(principals).alias("principal"),
    ).select("*", F.explode(F.array(*[F.lit(a) for a in ACTIONS])).alias("action"))
    in_auth = F.array_contains("authenticated_actions", F.col("action"))
    in_owner = F.array_contains("owner_actions", F.col("action"))
    allowed = (
        F.when(F.col("principal") == "guest", F.lit(False))
        .when(F.col("principal") == "other_signed_in", in_auth)
        .otherwise(in_auth | in_owner)
    )
    return rows.select("zone", "principal", "action", allowed.alias("allowed"))
