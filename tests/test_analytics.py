"""Graph components, near-duplicate search and sketches against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.functions.urls import positional_username
from vitrine.operators.graph import connected_components
from vitrine.operators.similarity import candidate_pairs, similar_pairs
from vitrine.plans import analytics, warehouse


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_long_chain_and_stars(spark):
    rng = random.Random(3)
    chain = [f"c{i:04d}" for i in range(300)]
    shuffled = chain[:]
    rng.shuffle(shuffled)  # node order unrelated to chain order
    edges = list(zip(shuffled, shuffled[1:]))
    star = [("hub", f"s{i}") for i in range(50)]
    rand = [(f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(60)]
    lonely = ["z_alone"]
    all_edges = edges + star + rand
    nodes = sorted({n for e in all_edges for n in e} | set(lonely))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(all_edges, "a string, b string"))
    assert dict((r.node, r.component) for r in got.collect()) == union_find(nodes, all_edges)


def test_account_components_on_tables(spark):
    base = data_dir("sf0.01")
    out = analytics.account_identity_components(spark, base).collect()
    handles = [r.handle for r in out]
    assert len(handles) == len(set(handles))
    sizes = {}
    for r in out:
        sizes.setdefault(r.component, []).append(r.handle)
    for comp, members in sizes.items():
        assert comp == min(members)
        assert all(r.size == len(sizes[r.component]) for r in out if r.component == comp)


def test_near_duplicates_match_brute_force(spark):
    # made-up shop biographies: a few templates, each copied with small edits
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    items = []
    for t in range(30):
        template = rng.sample(vocab, 12)
        for c in range(4):
            words = template[:]
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(vocab)
            items.append((t * 10 + c, sorted(set(words))))
    items += [(9000 + i, sorted(set(rng.sample(vocab, 8)))) for i in range(60)]
    df = spark.createDataFrame(items, "item long, words array<string>")
    got = {(r.item_a, r.item_b): r.similarity for r in similar_pairs(df, 0.8).collect()}
    truth = {}
    for (a, wa), (b, wb) in itertools.combinations(items, 2):
        j = len(set(wa) & set(wb)) / len(set(wa) | set(wb))
        if j >= 0.8:
            truth[(min(a, b), max(a, b))] = j
    assert truth, "the made-up data must contain near copies"
    assert set(got) <= set(truth)
    assert all(abs(got[k] - truth[k]) < 1e-9 for k in got)
    assert len(got) >= 0.9 * len(truth)


def test_few_candidates_among_texts_of_few_words(spark):
    # made-up word sets: they draw on the same 45 words, so most overlap by half; some are near copies
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(45)]
    sets = {f"s{i:03}": set(rng.sample(vocab, rng.randint(22, 30))) for i in range(500)}
    sets |= {f"t{i:03}": sets[f"s{i:03}"] - {min(sets[f"s{i:03}"])} for i in range(40)}
    df = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "set_id string, words array<string>")
    got = {(r.s1, r.s2) for r in candidate_pairs(df, 0.8).collect()}
    true = {(a, b) for a, b in itertools.combinations(sorted(sets), 2)
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(true) >= 40
    assert len(true & got) >= 0.9 * len(true)
    assert len(got) <= len(sets)


def test_sketches_within_bounds(spark):
    base = data_dir("sf0.01")
    disc = warehouse.discovered_profiles(spark, base)
    exact = {r.search_term_id: r.n for r in
             disc.groupBy("search_term_id").agg(F.count_distinct("username").alias("n")).collect()}
    approx = {r.search_term_id: r.approx_usernames for r in
              analytics.approx_distinct_profiles_per_term(spark, base).collect()}
    assert set(approx) == set(exact)
    assert all(abs(round(approx[k]) - exact[k]) <= 0.05 * exact[k] for k in exact)

    organic = warehouse.organic_results(spark, base)
    names = [r.u for r in organic.select(positional_username("url").alias("u")).collect()
             if r.u is not None]
    counts = {}
    for n in names:
        counts[n] = counts.get(n, 0) + 1
    slack = 0.001 * len(names)
    kth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    top = {r.username: r.approx_count for r in analytics.heavy_hitter_handles(spark, base).collect()}
    assert len(top) == min(100, len(counts))
    for u, c in top.items():
        assert counts[u] <= c <= counts[u] + slack and counts[u] >= kth - slack
    assert all(u in top for u, c in counts.items() if c > kth + slack)


def test_follower_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    served = warehouse.profiles_with_latest_details(spark, base).where("followers_count is not null")
    groups = {}
    for r in served.select("country", "followers_count").collect():
        groups.setdefault(r.country, []).append(r.followers_count)
    for r in analytics.approx_follower_quantiles(spark, base).collect():
        values = sorted(groups[r.country])
        n = len(values)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= max(1, 0.01 * n) for k in ranks)


def test_account_components_match_union_find_on_tables(spark):
    import json
    import re
    from vitrine.sources.tables import read_table
    base = data_dir("sf0.01")
    seen, nodes, edges, by_account = set(), set(), [], {}
    for r in read_table(spark, base, "profile_raw").collect():
        if r.id in seen:
            continue
        seen.add(r.id)
        p = json.loads(r.data)
        text = lambda v: None if v is None else (v if isinstance(v, str) else json.dumps(v))
        returned, account = text(p.get("username")), text(p.get("id"))
        requested = None
        if isinstance(p.get("inputUrl"), str):
            m = re.match(r"^(?:[A-Za-z]+:)?(?://[^/?#]*)?/?([^/?#]*)", p["inputUrl"])
            requested = m.group(1) or None
        for n in (returned, requested):
            if n is not None:
                nodes.add(n)
        if requested is not None and returned is not None:
            edges.append((requested, returned))
        if account is not None and returned is not None:
            by_account.setdefault(account, []).append(returned)
    for names in by_account.values():
        edges += [(names[0], n) for n in names[1:]]
    truth = union_find(sorted(nodes), edges)
    sizes = {}
    for n, c in truth.items():
        sizes[c] = sizes.get(c, 0) + 1
    got = analytics.account_identity_components(spark, base).collect()
    assert {r.handle: (r.component, r.size) for r in got} == \
        {n: (c, sizes[c]) for n, c in truth.items()}


def test_global_position_is_a_dense_rank_of_a_total_order(spark):
    from vitrine.operators.ranking import global_position
    rng = random.Random(5)
    values = rng.sample(range(100000), 5000)
    df = spark.createDataFrame([(v, f"r{v}") for v in values], "k long, label string")
    got = global_position(df.repartition(7), [F.col("k")], partitions=13).collect()
    expected = {v: i for i, v in enumerate(sorted(values))}
    assert {r.k: r.position for r in got} == expected
