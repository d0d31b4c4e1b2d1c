"""Access decisions: classify keys, find signed-in callers, decide requests.

The policy is joined on the key's first segment, an equi-join against a
broadcast table of one row per zone, so decisions never need a nested-loop
join and never shuffle the request log. Callers are looked up in the
signed-in identities with a checked broadcast (or a skew-aware shuffle join
when the identity table is large).

Deny by default: a NULL key, NULL or unknown action, or guest caller is
denied, and ``allowed`` is never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.operators.joins import fits, is_local, lookup
from lakegate.operators.policy import ACTIONS, MAX_ZONES

# Reasons in the order they are tested; the first that applies is reported.
REASONS = ("guest", "no_matching_path", "authenticated_grant", "owner_grant", "not_granted")

_POLICY_COLS = ("_owner_scoped", "_auth_actions", "_owner_actions")


def _policy_side(policy: DataFrame, suffix: str = "") -> DataFrame:
    if not is_local(policy) and not fits(policy, MAX_ZONES):
        raise ValueError(f"policy has more than {MAX_ZONES} zones")
    return F.broadcast(
        policy.select(
            F.col("zone").alias(f"_cand_zone{suffix}"),
            F.col("owner_scoped").alias(f"_owner_scoped{suffix}"),
            F.col("authenticated_actions").alias(f"_auth_actions{suffix}"),
            F.col("owner_actions").alias(f"_owner_actions{suffix}"),
        )
    )


def attach_policy(
    df: DataFrame, policy: DataFrame, key: str = "key", suffix: str = "", names: tuple[str, str, str] | None = None
) -> DataFrame:
    """Add zone, owner_id, relative_key and the matched zone's grants.

    A zone matches when the key's first segment, followed by '/', equals it
    exactly. For owner-scoped zones the second segment must be non-empty and
    followed by '/'; it becomes ``owner_id``. When nothing matches, zone,
    owner_id and relative_key are NULL and the grants are NULL.
    """
    zone_c, owner_c, rel_c = names or (f"zone{suffix}", f"owner_id{suffix}", f"relative_key{suffix}")
    k = F.col(key)
    cand = F.when(F.instr(k, "/") > 0, F.substring_index(k, "/", 1))
    joined = df.withColumn(f"_cand_zone{suffix}", cand).join(
        _policy_side(policy, suffix), f"_cand_zone{suffix}", "left"
    )
    cz = F.col(f"_cand_zone{suffix}")
    scoped = F.col(f"_owner_scoped{suffix}")
    rest = k.substr(F.length(cz) + 2, F.lit(1 << 30))
    slash = F.instr(rest, "/")
    owner_ok = slash > 1
    matched = scoped.isNotNull() & (~scoped | owner_ok)
    out = joined.select(
        "*",
        F.when(matched, cz).alias(zone_c),
        F.when(matched & scoped, F.substring_index(rest, "/", 1)).alias(owner_c),
        F.when(matched, F.when(scoped, rest.substr(slash + 1, F.lit(1 << 30))).otherwise(rest)).alias(rel_c),
    )
    for c in _POLICY_COLS:
        out = out.withColumn(f"{c}{suffix}", F.when(matched, F.col(f"{c}{suffix}")))
    return out.drop(f"_cand_zone{suffix}")


def classify_keys(df: DataFrame, policy: DataFrame, key: str = "key") -> DataFrame:
    """Tag each row's key with ``zone``, ``owner_id`` and ``relative_key``."""
    return attach_policy(df, policy, key).drop(*_POLICY_COLS)


def _signed_rows(identities: DataFrame) -> DataFrame:
    return identities.filter(F.col("authenticated") == F.lit(True)).select("identity_id")


def signed_in_identities(identities: DataFrame) -> DataFrame:
    """Distinct ids whose ``authenticated`` flag is true (NULL counts as signed out)."""
    return _signed_rows(identities).distinct()


def flag_signed_in(df: DataFrame, identities: DataFrame, id_col: str = "identity_id", out: str = "signed_in") -> DataFrame:
    """Add ``out``: true when ``id_col`` exactly equals a signed-in identity.

    Spark broadcasts the signed-in ids while they are small; see ``joins.lookup``.
    """
    signed = signed_in_identities(identities).select(F.col("identity_id").alias(id_col), F.lit(True).alias("_signed_in"))
    j = lookup(df, signed, id_col)
    return j.withColumn(out, F.coalesce(F.col("_signed_in"), F.lit(False))).drop("_signed_in")


def _grant(action: Column, suffix: str = "", identity: Column | None = None, owner: Column | None = None):
    identity = F.col("identity_id") if identity is None else identity
    owner = F.col(f"owner_id{suffix}") if owner is None else owner
    by_auth = F.coalesce(F.array_contains(F.col(f"_auth_actions{suffix}"), action), F.lit(False))
    by_owner = F.coalesce(
        F.col(f"_owner_scoped{suffix}")
        & (identity == owner)
        & F.array_contains(F.col(f"_owner_actions{suffix}"), action),
        F.lit(False),
    )
    return by_auth, by_owner


def decision_columns(signed_in: Column, zone: Column, by_auth: Column, by_owner: Column) -> tuple[Column, Column]:
    """``allowed`` and ``reason`` from the caller state, the zone and the two grants."""
    reason = (
        F.when(~signed_in, F.lit("guest"))
        .when(zone.isNull(), F.lit("no_matching_path"))
        .when(by_auth, F.lit("authenticated_grant"))
        .when(by_owner, F.lit("owner_grant"))
        .otherwise(F.lit("not_granted"))
    )
    allowed = signed_in & zone.isNotNull() & (by_auth | by_owner)
    return allowed, reason


def decide(df: DataFrame, identities: DataFrame, policy: DataFrame, *, signed_in: str | None = None) -> DataFrame:
    """Add ``zone, owner_id, relative_key, signed_in, allowed, reason`` to requests.

    ``df`` needs ``identity_id``, ``action`` and ``key``. When ``signed_in``
    names an existing boolean column, it is used as the caller state instead
    of the identities snapshot.
    """
    if signed_in is None:
        df = flag_signed_in(df, identities)
        signed_in = "signed_in"
    df = attach_policy(df, policy)
    by_auth, by_owner = _grant(F.col("action"))
    allowed, reason = decision_columns(F.col(signed_in), F.col("zone"), by_auth, by_owner)
    return df.withColumn("allowed", allowed).withColumn("reason", reason).drop(*_POLICY_COLS)


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per ``request_id`` (repeated deliveries are identical copies).

    Only ``columns`` are kept, so Parquet reads nothing else. Because copies
    are identical, de-duplicating the projected rows is the same as keeping
    one row per id, and it runs as a hash aggregation with map-side
    pre-aggregation (``first()`` over strings would force a sort).
    """
    cols = ["request_id", *[c for c in columns if c != "request_id"]]
    return requests.select(*cols).distinct()


DECISION_COLUMNS = ("request_id", "ts", "identity_id", "action", "key", "zone", "owner_id", "allowed", "reason")


def authorize_requests(requests: DataFrame, identities: DataFrame, policy: DataFrame) -> DataFrame:
    """One decision per distinct request, batch or streaming input alike."""
    base = distinct_requests(requests, "ts", "identity_id", "action", "key")
    return decide(base, identities, policy).select(*DECISION_COLUMNS)


def signed_in_only(requests: DataFrame, identities: DataFrame) -> DataFrame:
    """Distinct requests whose caller exactly equals a signed-in identity."""
    base = distinct_requests(requests, "identity_id", "action", "key")
    return flag_signed_in(base, identities).filter(F.col("signed_in")).select("request_id", "identity_id", "action", "key")


def guest_causes(requests: DataFrame, identities: DataFrame) -> DataFrame:
    """Why each guest request is a guest: null_identity, unknown_identity or not_signed_in."""
    base = distinct_requests(requests, "identity_id")
    raw = identities.select("identity_id", F.lit(True).alias("_known"), "authenticated")
    j = lookup(base, raw.dropDuplicates(["identity_id"]), "identity_id")
    cause = (
        F.when(F.col("identity_id").isNull(), F.lit("null_identity"))
        .when(F.col("_known").isNull(), F.lit("unknown_identity"))
        .when(~F.coalesce(F.col("authenticated"), F.lit(False)), F.lit("not_signed_in"))
    )
    return j.select("request_id", "identity_id", cause.alias("cause")).filter(F.col("cause").isNotNull())


def effective_permissions(pairs: DataFrame, identities: DataFrame, policy: DataFrame) -> DataFrame:
    """For distinct ``(identity_id, key)`` pairs, the sorted actions the policy permits."""
    base = pairs.select("identity_id", "key").filter(F.col("key").isNotNull()).distinct()
    df = attach_policy(flag_signed_in(base, identities), policy)

    def permitted(a: Column) -> Column:
        by_auth, by_owner = _grant(a)
        return F.col("signed_in") & F.col("zone").isNotNull() & (by_auth | by_owner)

    actions = F.filter(F.array(*[F.lit(a) for a in sorted(ACTIONS)]), permitted)
    return df.select("identity_id", "key", actions.alias("actions"))


def grant_usage(decided: DataFrame, rules: DataFrame) -> DataFrame:
    """How often each declared grant was used: one row per rule and action, used or not.

    ``decided`` holds decided requests; repeated deliveries count once. A
    request uses every grant that would allow it. ``needed`` counts the requests
    that no other rule would allow; a grant without any can be withdrawn.
    """
    zone = F.substring_index("path_pattern", "/", 1).alias("zone")
    grants = rules.select("rule_id", "principal", zone, F.explode(F.array_distinct("actions")).alias("action"))
    everyone = F.col("principal") == "authenticated"
    per_zone = grants.groupBy("zone", "action").agg(
        F.array_sort(F.collect_set(F.when(everyone, F.col("rule_id")))).alias("_shared"),
        F.array_sort(F.collect_set(F.when(~everyone, F.col("rule_id")))).alias("_own"),
    )
    by_owner = F.col("identity_id") == F.col("owner_id")
    rule_ids = F.when(by_owner, F.concat("_shared", "_own")).otherwise(F.col("_shared"))
    used = decided.filter("signed_in").join(per_zone, ["zone", "action"])
    used = used.select("request_id", "ts", "identity_id", "action", rule_ids.alias("_rules")).distinct()
    used = used.select("*", F.explode("_rules").alias("rule_id")).groupBy("rule_id", "action").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.size("_rules") == 1).alias("needed"),
        F.countDistinct("identity_id").alias("callers"),
        F.max("ts").alias("last_ts"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "needed", "callers")]
    return grants.select("rule_id", "action").join(used, ["rule_id", "action"], "left").select("rule_id", "action", *counts, "last_ts")


def reachable(policy: DataFrame, identity_id: str | None, action: str) -> Column:
    """Keys in the folders that the policy opens to a signed-in identity, as prefixes that reach the scan.

    Some of these keys may still be denied; no other key can be allowed.
    """
    shared, own = F.array_contains("authenticated_actions", action), F.array_contains("owner_actions", action)
    found = F.lit(False)
    for zone, everyone in policy.filter(shared | (F.col("owner_scoped") & own)).select("zone", shared).collect():
        if everyone:
            found = found | F.col("key").startswith(f"{zone}/")
        elif identity_id:
            found = found | F.col("key").startswith(f"{zone}/{identity_id}/")
    return found


def visible_objects(
    objects: DataFrame, identities: DataFrame, identity_id: str, policy: DataFrame, action: str = "read"
) -> DataFrame:
    """Objects the given identity may act on with ``action`` (row-level security).

    The caller is checked once against the signed-in identities; an
    identity that is not signed in sees nothing.
    """
    caller = signed_in_identities(identities.filter(F.col("identity_id") == F.lit(identity_id))).select(
        F.col("identity_id").alias("_caller")
    )
    df = attach_policy(objects.withColumn("_caller", F.lit(identity_id)), policy)
    by_auth, by_owner = _grant(F.lit(action), identity=F.col("_caller"))
    visible = df.filter(F.col("zone").isNotNull() & (by_auth | by_owner))
    return visible.join(F.broadcast(caller), "_caller", "left_semi").drop("_caller", *_POLICY_COLS)


def resolve_locations(identities: DataFrame, prefixes: DataFrame, max_templates: int = 1000) -> DataFrame:
    """Default browse locations per signed-in identity.

    Each template is filled with the exact identity id; templates naming the
    identity are skipped for ids that are empty or contain '/', because such
    ids cannot form a safe folder prefix. The templates are a small
    configuration table, checked for size and attached to every identity as
    a literal array (no join).
    """
    templates = prefixes.select("position", "template").limit(max_templates + 1).collect()
    if len(templates) > max_templates:
        raise ValueError(f"more than {max_templates} browse templates")
    arr = F.array(
        *[F.struct(F.lit(t.position).cast("int").alias("position"), F.lit(t.template).alias("template")) for t in templates]
    )
    ids = signed_in_identities(identities)
    usable = (F.length("identity_id") > 0) & (F.instr("identity_id", "/") == 0)
    rows = ids.select("identity_id", usable.alias("_usable"), F.explode(arr).alias("_t"))
    needs_id = F.instr(F.col("_t.template"), "{identity_id}") > 0
    prefix = F.replace(F.col("_t.template"), F.lit("{identity_id}"), F.col("identity_id"))
    return rows.filter(~needs_id | F.col("_usable")).select(
        "identity_id",
        F.col("_t.position").alias("position"),
        F.substring_index(prefix, "/", 1).alias("zone"),
        prefix.alias("prefix"),
        needs_id.alias("per_identity"),
    )
