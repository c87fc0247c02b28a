"""Access control as data: user permissions, read/write policies and review edits.

Permissions live in each user's JSON metadata (``permissions`` array). Two
roles review profiles: ``admin`` and ``profile_cleaner``. Reviewers may read
every row of the operational tables and the serving view, insert profiles and
edit a profile's ``status`` and ``notes``; nobody may delete or write another
table. No policy looks at row values, so a caller sees all rows or none. These
are data filters for reports and replays, not a security boundary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import payloads as P
from vitrine.operators.series import previous_values
from vitrine.functions.permissions import (ADMIN_ROLE, CLEANER_ROLE, claim_permissions,
                                           has_any_role, has_role, permissions_of,
                                           with_permissions)
from vitrine.plans.settings import PROFILE_STATUSES
from vitrine.sources.tables import read_table
from vitrine.sources.versions import commit_tables

EDITABLE_COLUMNS = ["status", "notes"]

# ------------------------------------------------------------------ permissions


def lookup_permissions(users: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Email and stored permissions of every user, or of the users in ``ids``
    (a one-column DataFrame of user ids)."""
    chosen = users if ids is None else users.join(ids.toDF("id"), "id", "left_semi")
    return chosen.select("id", "email",
                         permissions_of(F.col("raw_app_meta_data")).alias("permissions"))


def flag_users(users: DataFrame) -> DataFrame:
    perms = permissions_of(F.col("raw_app_meta_data"))
    return users.select("id", has_role(perms, ADMIN_ROLE).alias("is_admin"),
                        has_role(perms, CLEANER_ROLE).alias("is_cleaner"),
                        has_any_role(perms).alias("is_reviewer"))


def email_domain_is(domain: str) -> Column:
    return F.coalesce(F.lower(F.col("email")).endswith(domain.lower()), F.lit(False))


def grant_role(users: DataFrame, targets: Column, role: str) -> DataFrame:
    """Append ``role`` to the targets' permissions unless already present;
    create the array (or the whole document) when missing."""
    meta = F.col("raw_app_meta_data")
    perms = permissions_of(meta)
    role_arr = F.array(F.lit(role))
    needs = targets & ~has_role(perms, role)
    new_perms = F.when(perms.isNull(), role_arr).otherwise(F.concat(perms, role_arr))
    return users.select(
        "id", F.when(needs, with_permissions(meta, new_perms)).otherwise(meta)
        .alias("raw_app_meta_data"), needs.alias("changed"))


def revoke_role(users: DataFrame, targets: Column, role: str) -> DataFrame:
    """Remove every occurrence of ``role`` from the targets' permission arrays;
    documents without an array stay as they are."""
    meta = F.col("raw_app_meta_data")
    perms = permissions_of(meta)
    needs = targets & has_role(perms, role)
    return users.select(
        "id", F.when(needs, with_permissions(meta, F.array_remove(perms, role))).otherwise(meta)
        .alias("raw_app_meta_data"), needs.alias("changed"))


def replay_permission_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Users' metadata after applying the change log in (changed_at, change_id) order.

    Roles do not interact, so each (user, role) is replayed on its own: an add
    changes the document only when the role is absent just before it, a remove
    only when it is present. The role's final membership is its last action;
    original occurrences survive only if the role was never removed; a role
    (re-)added after being absent goes to the end, in order of that add.
    """
    perms0 = permissions_of(F.col("raw_app_meta_data"))
    base = users.select(F.col("id").alias("user_id"), perms0.alias("perms0"))
    order = F.struct("changed_at", "change_id")
    # the previous action of the same (user, role), computed chunk by chunk so
    # a (user, role) holding much of the log is not sorted in a single task
    steps = (previous_values(changes.join(base, "user_id"), ["user_id", "role"],
                             ["changed_at", "change_id"], ["action"])
             .withColumnRenamed("prev_action", "prev")
             .withColumn("present_before",
                         F.when(F.col("prev").isNull(),
                                F.coalesce(F.array_contains("perms0", F.col("role")), F.lit(False)))
                         .otherwise(F.col("prev") == "add"))
             .withColumn("altered", ((F.col("action") == "add") & ~F.col("present_before"))
                         | ((F.col("action") == "remove") & F.col("present_before"))))
    per_role = (steps.groupBy("user_id", "role")
                .agg(F.max_by("action", order).alias("last_action"),
                     F.max(F.col("action") == "remove").alias("any_remove"),
                     F.max(F.when(F.col("altered") & (F.col("action") == "add"), order))
                     .alias("append_at"),
                     F.sum(F.col("altered").cast("long")).alias("altered")))
    appended = F.when((F.col("last_action") == "add") & F.col("append_at").isNotNull(),
                      F.struct(F.col("append_at").alias("at"), F.col("role").alias("role")))
    per_user = (per_role.groupBy("user_id")
                .agg(F.collect_list(F.when(F.col("any_remove"), F.col("role"))).alias("removed"),
                     F.array_sort(F.collect_list(appended)).alias("appended"),
                     F.sum("altered").alias("changes_applied")))
    meta = F.col("raw_app_meta_data")
    kept = F.filter(F.coalesce(perms0, F.array().cast("array<string>")),
                    lambda r: ~F.coalesce(F.array_contains(F.col("removed"), r), F.lit(False)))
    final = F.concat(kept, F.transform("appended", lambda s: s["role"]))
    touched = F.coalesce(F.col("changes_applied"), F.lit(0)) > 0
    out = users.join(per_user, users["id"] == per_user["user_id"], "left")
    return out.select(
        "id",
        F.when(touched, final).otherwise(perms0).alias("permissions"),
        F.when(touched, with_permissions(meta, final)).otherwise(meta).alias("raw_app_meta_data"),
        F.coalesce(F.col("changes_applied"), F.lit(0)).cast("long").alias("changes_applied"))


# ------------------------------------------------------------------ policies


def body_keys() -> Column:
    return F.json_object_keys(F.col("body"))


def write_policy_reason() -> Column:
    """First reason that applies to a write request: ``no_role``, ``delete``,
    ``table``, ``columns``, else ``allowed``. A body that is no JSON object names no
    column it may change, so it counts as ``columns``."""
    no_object = F.col("body").isNotNull() & body_keys().isNull()
    extra_keys = no_object | (F.size(F.array_except(F.coalesce(body_keys(), F.array().cast("array<string>")),
                                       F.array(*[F.lit(c) for c in EDITABLE_COLUMNS]))) > 0)
    reviewer = has_any_role(claim_permissions(F.col("claims")))
    return (F.when(~reviewer, "no_role")
            .when(F.col("method") == "DELETE", "delete")
            .when(F.col("target_table") != "profiles", "table")
            .when((F.col("method") == "PATCH") & extra_keys, "columns")
            .when(F.col("method").isin("POST", "PATCH"), "allowed")
            .otherwise("method"))


def check_write_policy(requests: DataFrame) -> DataFrame:
    """Each non-GET request with ``allowed`` and the first ``reason`` that applies."""
    reason = write_policy_reason()
    return (requests.where(F.col("method") != "GET")
            .select("request_id", (reason == "allowed").alias("allowed"), reason.alias("reason")))


def is_profile_edit() -> Column:
    """Whether a request is a PATCH of one profile."""
    return ((F.col("method") == "PATCH") & (F.col("target_table") == "profiles")
            & F.col("profile_id").isNotNull())


def edit_allowed() -> Column:
    """Whether a request edits a profile within the write policy and the allowed statuses."""
    keys = F.coalesce(body_keys(), F.array().cast("array<string>"))
    status_ok = ~F.array_contains(keys, "status") | F.coalesce(
        P.variant_text(P.parse_document("body"), "status").isin(*PROFILE_STATUSES), F.lit(False))
    return is_profile_edit() & (write_policy_reason() == "allowed") & status_ok


def review_edits(requests: DataFrame) -> DataFrame:
    """PATCH requests to profiles with the write policy and status rules applied:
    ``allowed`` plus the parsed ``status`` / ``notes`` values and whether each
    key is present. Row-by-row, so it also runs on a stream."""
    body = P.parse_document("body")
    keys = F.coalesce(body_keys(), F.array().cast("array<string>"))
    return requests.where(is_profile_edit()).select(
        "request_id", "user_id", "profile_id", "requested_at",
        F.array_contains(keys, "status").alias("has_status"), P.variant_text(body, "status").alias("status"),
        F.array_contains(keys, "notes").alias("has_notes"), P.variant_text(body, "notes").alias("notes"),
        edit_allowed().alias("allowed"))


def edit_state(edits: DataFrame) -> DataFrame:
    """Per profile: the latest allowed status and notes edits (as structs
    ordered by request time and id) and the latest edit time. Each field is a
    maximum, so partial states merge by taking maxima again."""
    order = [F.col("requested_at"), F.col("request_id")]
    return (edits.where("allowed").groupBy(F.col("profile_id").alias("id"))
            .agg(F.max(F.when(F.col("has_status"), F.struct(*order, F.col("status").alias("v"))))
                 .alias("s"),
                 F.max(F.when(F.col("has_notes"), F.struct(*order, F.col("notes").alias("v"))))
                 .alias("n"),
                 F.max("requested_at").alias("edited_at")))


def apply_edit_state(profiles: DataFrame, state: DataFrame) -> DataFrame:
    """Profiles with an edit state applied; unknown profile ids do nothing."""
    out = profiles.join(state, "id", "left")
    return out.select(
        "id", "username", "country",
        F.when(F.col("s").isNotNull(), F.col("s.v")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("n").isNotNull(), F.col("n.v")).otherwise(F.col("notes")).alias("notes"),
        "created_at", F.coalesce("edited_at", "updated_at").alias("updated_at"))


def apply_review_edits(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Profiles after applying allowed edits in (requested_at, request_id) order.

    The last allowed edit that sets a column decides it (a JSON null clears
    notes); updated_at becomes the time of the last allowed edit.
    """
    return apply_edit_state(profiles, edit_state(review_edits(requests)))


def read_visibility(requests: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Rows each GET request may see: the target's row count for reviewers, else 0.

    ``table_rows`` has one row per API target (a handful of names), so it is
    broadcast.
    """
    reviewer = has_any_role(claim_permissions(F.col("claims")))
    return (requests.where(F.col("method") == "GET")
            .join(F.broadcast(table_rows), "target_table", "left")
            .select("request_id", "target_table",
                    F.when(reviewer, F.coalesce("rows", F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("visible_rows")))


# ------------------------------------------------------------------ jobs over a folder


def permission_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every user's email and stored permissions array."""
    return lookup_permissions(read_table(spark, base, "app_users"))


def flag_permissions(spark: SparkSession, base: str) -> DataFrame:
    """Admin, profile-cleaner and reviewer flags of every user from their stored permissions."""
    return flag_users(read_table(spark, base, "app_users"))


def add_permission(spark: SparkSession, base: str, role: str = CLEANER_ROLE,
                   domain: str = "@ops.example") -> DataFrame:
    """Grant ``role`` to users whose email ends with ``domain``; one row per user with the next
    metadata and whether it changed."""
    return grant_role(read_table(spark, base, "app_users"), email_domain_is(domain), role)


def remove_permission(spark: SparkSession, base: str, role: str = CLEANER_ROLE,
                      domain: str = "@mail.example") -> DataFrame:
    """Revoke ``role`` from users whose email ends with ``domain``; one row per user with the
    next metadata and whether it changed."""
    return revoke_role(read_table(spark, base, "app_users"), email_domain_is(domain), role)


def apply_permission_changes(spark: SparkSession, base: str) -> DataFrame:
    """Replay the role grant and removal log in order; each user's final permissions, metadata
    and number of effective changes."""
    return replay_permission_changes(read_table(spark, base, "app_users"),
                                     read_table(spark, base, "permission_changes"))


def policy_write_check(spark: SparkSession, base: str) -> DataFrame:
    """Each logged write request marked allowed or denied, with the first reason that applies."""
    return check_write_policy(read_table(spark, base, "api_requests"))


def review_edits_apply(spark: SparkSession, base: str) -> DataFrame:
    """The profile table after applying the permitted reviewer edits in request order."""
    return apply_review_edits(read_table(spark, base, "op_profiles"),
                              read_table(spark, base, "api_requests"))


def policy_read_visibility(spark: SparkSession, base: str) -> DataFrame:
    """Rows each logged read request may see under the reviewer read policies."""
    targets = {"profiles": "op_profiles", "keywords": "keyword_table",
               "profile_keywords": "profile_keyword_links",
               "profile_details": "op_profile_details",
               # the serving view has exactly one row per profile
               "profiles_with_latest_details": "op_profiles"}
    counts = [read_table(spark, base, table).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("target_table"), "rows")
              for name, table in targets.items()]
    table_rows = reduce(DataFrame.unionByName, counts)
    return read_visibility(read_table(spark, base, "api_requests"), table_rows)


def stale_token_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose token roles disagree with the user's stored roles."""
    requests = read_table(spark, base, "api_requests")
    stored = flag_users(read_table(spark, base, "app_users")).select(
        F.col("id").alias("user_id"), F.col("is_reviewer").alias("stored_reviewer"))
    token = has_any_role(claim_permissions(F.col("claims")))
    return (requests.where(F.col("user_id").isNotNull()).join(stored, "user_id")
            .select("request_id", "user_id", token.alias("token_reviewer"), "stored_reviewer")
            .where(F.col("token_reviewer") != F.col("stored_reviewer")))


def reviewer_activity(spark: SparkSession, base: str) -> DataFrame:
    """Reads, writes, allowed writes and applied edits per API user, with first and last
    request times."""
    profiles = read_table(spark, base, "op_profiles").select(F.col("id").alias("known_id")).distinct()
    write = F.col("method") != "GET"
    requests = read_table(spark, base, "api_requests").select(
        "user_id", "requested_at", write.alias("write"),
        (write & (write_policy_reason() == "allowed")).alias("allowed"),
        F.when(edit_allowed(), F.col("profile_id")).alias("edited_id"))
    return (requests.join(profiles, F.col("edited_id") == F.col("known_id"), "left")
            .groupBy("user_id")
            .agg(F.count_if(~F.col("write")).alias("reads"), F.count_if("write").alias("writes"),
                 F.count_if("allowed").alias("writes_allowed"),
                 F.count("known_id").alias("edits_applied"),
                 F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")))


def commit_review_edits(spark: SparkSession, base: str, root: str) -> int:
    """Apply the permitted reviewer edits and commit the next profile table."""
    return commit_tables(spark, root, {"op_profiles": review_edits_apply(spark, base)})


def commit_permission_changes(spark: SparkSession, base: str, root: str) -> int:
    """Replay the permission log and commit the next users table."""
    users = read_table(spark, base, "app_users")
    replayed = apply_permission_changes(spark, base).select("id", "raw_app_meta_data")
    nxt = users.drop("raw_app_meta_data").join(replayed, "id").select(*users.columns)
    return commit_tables(spark, root, {"app_users": nxt})


def commit_role_change(spark: SparkSession, base: str, changed: DataFrame, root: str) -> int:
    """Commit the next users table under ``root`` after a grant or removal; ``changed`` is what
    :func:`add_permission` or :func:`remove_permission` returns."""
    users = read_table(spark, base, "app_users")
    nxt = users.drop("raw_app_meta_data").join(changed.select("id", "raw_app_meta_data"), "id")
    return commit_tables(spark, root, {"app_users": nxt.select(*users.columns)})
