"""Closed-form replays equal a sequential, row-by-row replay in Python."""

import json

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, norm, rows_of_spark
from tests.conftest import data_dir
from vitrine.plans import access, operational
from vitrine.sources.tables import read_table


def sequential_permissions(users, changes):
    """Apply each change in order to a dict of parsed metadata (brute force)."""
    state = {u["id"]: (json.loads(u["raw_app_meta_data"]) if u["raw_app_meta_data"] else None)
             for u in users}
    applied = {k: 0 for k in state}
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        uid, role = c["user_id"], c["role"]
        if uid not in state:
            continue
        meta = state[uid]
        perms = meta.get("permissions") if isinstance(meta, dict) else None
        if c["action"] == "add":
            if perms is not None and role in perms:
                continue
            meta = dict(meta) if isinstance(meta, dict) else {}
            meta["permissions"] = (list(perms) if perms is not None else []) + [role]
        else:
            if perms is None or role not in perms:
                continue
            meta = dict(meta)
            meta["permissions"] = [p for p in perms if p != role]
        state[uid] = meta
        applied[uid] += 1
    return state, applied


def test_permission_replay_matches_sequential(spark):
    for scale in ["sf0.01", "odd"]:
        base = data_dir(scale)
        users = [r.asDict() for r in read_table(spark, base, "app_users").collect()]
        changes = [r.asDict() for r in read_table(spark, base, "permission_changes").collect()]
        state, applied = sequential_permissions(users, changes)
        got = access.apply_permission_changes(spark, base).collect()
        assert len(got) == len(users)
        for row in got:
            meta = json.loads(row.raw_app_meta_data) if row.raw_app_meta_data else None
            assert meta == state[row.id], row.id
            expected_perms = meta.get("permissions") if isinstance(meta, dict) else None
            assert (list(row.permissions) if row.permissions is not None else None) == expected_perms
            assert row.changes_applied == applied[row.id]


def test_discovery_workflow_matches_run_by_run(spark):
    base = data_dir("sf0.01")
    landed = read_table(spark, base, "landed_responses")
    keywords = read_table(spark, base, "keyword_table")
    profiles = read_table(spark, base, "op_profiles")
    found = operational.found_usernames(landed, keywords).collect()
    runs = sorted({(r.run_time, r.run_id) for r in found})
    table = {r.username: r.asDict() for r in profiles.collect()}
    for run_time, run_id in runs:
        for r in found:
            if r.run_id != run_id:
                continue
            if r.username in table:
                table[r.username]["updated_at"] = run_time
            else:
                table[r.username] = {"id": None, "username": r.username, "country": None,
                                     "status": "active", "notes": None, "created_at": run_time,
                                     "updated_at": run_time}
    got = operational.discovery_workflow(spark, base)
    cols = ["username", "country", "status", "notes", "created_at", "updated_at"]
    expected = [tuple(norm(t[c]) for c in cols) for t in table.values()]
    assert_same_rows(rows_of_spark(got.select(*cols)), expected, "workflow")
    ids = got.select("id").collect()
    assert len({r.id for r in ids}) == len(ids)
    stored = {r.username: r.id for r in profiles.collect()}
    top = max(stored.values())
    for r in got.collect():
        assert (r.id == stored[r.username]) if r.username in stored else r.id > top


def test_review_edits_match_sequential(spark):
    base = data_dir("sf0.01")
    edits = access.review_edits(read_table(spark, base, "api_requests")).where("allowed")
    table = {r.id: r.asDict() for r in read_table(spark, base, "op_profiles").collect()}
    for e in sorted(edits.collect(), key=lambda e: (e.requested_at, e.request_id)):
        if e.profile_id not in table:
            continue
        row = table[e.profile_id]
        if e.has_status:
            row["status"] = e.status
        if e.has_notes:
            row["notes"] = e.notes
        row["updated_at"] = e.requested_at
    expected = [tuple(norm(v) for v in t.values()) for t in table.values()]
    assert_same_rows(rows_of_spark(access.review_edits_apply(spark, base)), expected, "edits")


def test_keyword_bulk_load_matches_sequential(spark):
    base = data_dir("sf0.01")
    stored = [r.asDict() for r in read_table(spark, base, "keyword_table").collect()]
    inserts = [r.asDict() for r in read_table(spark, base, "keyword_inserts").collect()]
    keys = {(k["search_term"], k["category"], k["keyword_en"], k["country"]) for k in stored
            if None not in (k["search_term"], k["category"], k["keyword_en"], k["country"])}
    added = []
    for r in sorted(inserts, key=lambda r: r["load_batch"]):
        if r["country"] is None or r["search_term"] is None:
            continue
        key = (r["search_term"], r["category"], r["keyword_en"], r["country"])
        if None not in key:
            if key in keys:
                continue
            keys.add(key)
        added.append(key)
    got = operational.keyword_bulk_load(spark, base)
    assert got.count() == len(stored) + len(added)
    new = got.where(F.col("id") > max(k["id"] for k in stored))
    assert_same_rows(rows_of_spark(new.select("search_term", "category", "keyword_en", "country")),
                     added, "inserted")
    assert new.select("created_at").distinct().count() == 1


def test_discovery_links_match_run_by_run(spark):
    base = data_dir("sf0.01")
    landed = read_table(spark, base, "landed_responses")
    keywords = read_table(spark, base, "keyword_table")
    names = {r.id: r.username for r in read_table(spark, base, "op_profiles").collect()}
    links = {}
    for r in read_table(spark, base, "profile_keyword_links").collect():
        links[(names.get(r.profile_id), r.keyword_id)] = r.created_at
    found = operational.found_usernames(landed, keywords).collect()
    for run_time, run_id in sorted({(r.run_time, r.run_id) for r in found}):
        for r in found:
            if r.run_id == run_id and (r.username, r.keyword_id) not in links:
                links[(r.username, r.keyword_id)] = run_time
    expected = [(u, k, norm(t)) for (u, k), t in links.items()]
    got = operational.discovery_workflow_links(spark, base)
    assert_same_rows(rows_of_spark(got), expected, "links")
