"""Operational jobs against straightforward Python versions of their rules."""

import json
import re
from urllib.parse import unquote_to_bytes

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, norm, rows_of_spark
from tests.conftest import data_dir
from vitrine.plans import access, operational
from vitrine.sources.tables import read_table


def test_grant_and_revoke_match_python(spark):
    for scale in ["sf0.01", "odd"]:
        base = data_dir(scale)
        users = read_table(spark, base, "app_users").collect()
        grant = {r.id: r for r in access.add_permission(spark, base).collect()}
        revoke = {r.id: r for r in access.remove_permission(spark, base).collect()}
        for u in users:
            meta = json.loads(u.raw_app_meta_data) if u.raw_app_meta_data else None
            email = (u.email or "").lower()
            perms = meta.get("permissions") if isinstance(meta, dict) else None
            # grant to @ops.example
            want = meta
            if email.endswith("@ops.example") and not (isinstance(perms, list)
                                                       and "profile_cleaner" in perms):
                want = dict(meta) if isinstance(meta, dict) else {}
                want["permissions"] = (perms if isinstance(perms, list) else []) + ["profile_cleaner"]
            got = grant[u.id]
            assert (json.loads(got.raw_app_meta_data) if got.raw_app_meta_data else None) == want
            assert got.changed == (want != meta)
            # revoke from @mail.example
            want = meta
            if email.endswith("@mail.example") and isinstance(perms, list) \
                    and "profile_cleaner" in perms:
                want = dict(meta)
                want["permissions"] = [p for p in perms if p != "profile_cleaner"]
            got = revoke[u.id]
            assert (json.loads(got.raw_app_meta_data) if got.raw_app_meta_data else None) == want
            assert got.changed == (want != meta)


def decode_component(term):
    """Percent-decoding as a URI component: the whole term as written when any
    '%' does not start a valid escape or the bytes are not UTF-8."""
    if re.search(r"%(?![0-9A-Fa-f]{2})", term):
        return term
    try:
        return unquote_to_bytes(term).decode("utf-8")
    except UnicodeDecodeError:
        return term


def test_search_requests_match_python(spark):
    base = data_dir("sf0.01")
    keywords = sorted(read_table(spark, base, "keyword_table").collect(), key=lambda r: r.id)
    expected = [(i, k.id, "picshelf " + decode_component(k.search_term), 1, 100, "th", "th")
                for i, k in enumerate(keywords)]
    assert_same_rows(rows_of_spark(operational.search_request_build(spark, base)), expected,
                     "requests")


def test_landed_items_match_python(spark):
    for scale in ["sf0.01", "odd"]:
        base = data_dir(scale)
        seen, expected = set(), []
        for r in read_table(spark, base, "landed_responses").collect():
            if (r.run_id, r.ordinal) in seen:
                continue
            seen.add((r.run_id, r.ordinal))
            body = json.loads(r.body)
            if isinstance(body, list):
                for i, item in enumerate(body):
                    expected.append((r.run_id, r.kind, r.ordinal, i,
                                     json.dumps(item, sort_keys=True), norm(r.loaded_at)))
        got = [(r.run_id, r.kind, r.ordinal, r.item_index,
                json.dumps(json.loads(r.item), sort_keys=True), norm(r.loaded_at))
               for r in operational.landed_response_items(spark, base).collect()]
        assert_same_rows(got, expected, "items")


def as_int(value):
    if value is None or isinstance(value, bool):
        return None
    text = str(value)
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    n = int(text)
    return n if -2**31 <= n < 2**31 else None


def test_details_workflow_matches_python(spark):
    base = data_dir("sf0.01")
    active = {r.username: r.id for r in read_table(spark, base, "op_profiles").collect()
              if r.status == "active"}
    seen, expected = set(), []
    for r in read_table(spark, base, "landed_responses").where(F.col("kind") == "details").collect():
        if (r.run_id, r.ordinal) in seen:
            continue
        seen.add((r.run_id, r.ordinal))
        for p in json.loads(r.body):
            if isinstance(p, dict) and isinstance(p.get("username"), str) and p["username"] in active:
                text = lambda v: None if v is None else (v if isinstance(v, str) else json.dumps(v))
                expected.append((r.run_id, r.ordinal, active[p["username"]], text(p.get("fullName")),
                                 text(p.get("biography")), text(p.get("externalUrl")),
                                 as_int(p.get("followersCount")), as_int(p.get("followsCount")),
                                 as_int(p.get("postsCount")), norm(r.loaded_at)))
    got = operational.details_workflow(spark, base)
    cols = [c for c in got.columns if c != "id"]
    assert_same_rows(rows_of_spark(got.select(*cols)), expected, "details")
    top = read_table(spark, base, "op_profile_details").agg(F.max("id")).first()[0]
    ids = [r.id for r in got.collect()]
    assert len(set(ids)) == len(ids) and all(i > top for i in ids)


def relaxed(text):
    """Python version of the relaxed integer rule."""
    if as_int(text) is not None:
        return as_int(text)
    m = re.fullmatch(r"([+-]?[0-9]+(?:\.[0-9]+)?)([kKmM]?)", text)
    if not m:
        return None
    from decimal import ROUND_HALF_UP, Decimal
    value = Decimal(m.group(1)) * {"": 1, "k": 1000, "m": 1000000}[m.group(2).lower()]
    if m.group(2):
        value = value.quantize(Decimal(1), rounding=ROUND_HALF_UP)
    elif value != value.to_integral_value():
        return None
    n = int(value)
    return n if -2**31 <= n < 2**31 else None


def test_quarantine_replay_recovers_exactly_the_fixable_rows(spark):
    from vitrine.plans import warehouse
    base = data_dir("sf0.01")
    history = {r.raw_profile_id: r for r in warehouse.profile_details_history(spark, base).collect()}
    rejects = warehouse.profile_payload_rejects(spark, base).collect()
    booleans = {"private", "verified", "hasChannel", "joinedRecently", "isBusinessAccount"}
    fixable = {}
    for r in rejects:
        ok = r.json_key not in booleans and relaxed(r.value) is not None
        fixable[r.raw_profile_id] = fixable.get(r.raw_profile_id, True) and ok
    replayed = warehouse.quarantine_replay(spark, base).collect()
    ids = [r.raw_profile_id for r in replayed]
    assert len(ids) == len(set(ids))
    by_id = {r.raw_profile_id: r for r in replayed}
    assert all(by_id[i] == row for i, row in history.items())
    assert set(by_id) - set(history) == {i for i, ok in fixable.items() if ok}
    for r in rejects:
        if fixable[r.raw_profile_id]:
            column = {"postsCount": "posts_count", "followsCount": "follows_count",
                      "followersCount": "followers_count", "igtvVideoCount": "igtv_video_count",
                      "highlightReelCount": "highlight_reel_count"}[r.json_key]
            assert getattr(by_id[r.raw_profile_id], column) == relaxed(r.value)
