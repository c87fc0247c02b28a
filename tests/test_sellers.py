"""Groups of shops by seller, against comparing all shops with each other."""

import itertools
import re

from tests.conftest import data_dir
from tests.test_analytics import union_find
from vitrine.plans import analytics, sellers, shops


def groups_by_brute_force(catalogue, accounts):
    """The least username of each shop's group, from all pairs of shops."""
    components, edges = {}, []
    for row in accounts:
        components.setdefault(row.handle.lower(), set()).add(row.component)
    facts = [(row.username, re.split("[?#]", row.external_url or "")[0].rstrip("/"),
              set((row.biography or "").lower().split()), components.get(row.username, set())) for row in catalogue]
    for (a, link_a, words_a, of_a), (b, link_b, words_b, of_b) in itertools.combinations(facts, 2):
        alike = min(len(words_a), len(words_b)) >= 5 and 10 * len(words_a & words_b) >= 8 * len(words_a | words_b)
        if (link_a and link_a == link_b) or alike or of_a & of_b:
            edges.append((a, b))
    return union_find([fact[0] for fact in facts], edges)


def check(found, expected):
    assert {row.username: row.seller for row in found} == expected
    sizes = {}
    for seller in expected.values():
        sizes[seller] = sizes.get(seller, 0) + 1
    assert all(row.shops == sizes[row.seller] for row in found) and len(found) == len(expected)


def test_links_biographies_and_accounts_join_shops(spark):
    # made-up shops: chains over a link, a biography and a renamed account
    text = "hand made silver rings from chiang mai since 1999 ask for sizes"
    catalogue = spark.createDataFrame([
        ("a", "https://x.example/shop/?ref=1", None), ("b", "https://x.example/shop#top", text),
        ("c", None, text + " now"), ("d", "/", "short text"), ("e", "?q", "short text"), ("f", None, None),
        ("g", "https://X.example/shop", ""), ("h", None, None), ("i", None, text.upper())],
        "username string, external_url string, biography string")
    accounts = spark.createDataFrame([("F", "F"), ("old", "F"), ("h", "F"), ("H", "H"), ("d", "H"), ("gone", "gone")],
                                     "handle string, component string")
    found = sellers.group_by_seller(catalogue, accounts).collect()
    check(found, groups_by_brute_force(catalogue.collect(), accounts.collect()))
    assert {row.username: row.seller for row in found} == {
        "a": "a", "b": "a", "c": "a", "i": "a", "d": "d", "f": "d", "h": "d", "e": "e", "g": "g"}
    assert sellers.group_by_seller(catalogue.limit(0), accounts).count() == 0


def test_seller_groups_on_tables(spark):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        expected = groups_by_brute_force(shops.unified_catalogue(spark, base).collect(),
                                         analytics.account_identity_components(spark, base).collect())
        check(sellers.seller_groups(spark, base).collect(), expected)
