"""Data-quality jobs: required columns, declared keys, references, repeated
deliveries, accepted values and the declared tests of the warehouse build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import payloads as P
from vitrine.operators import quality as Q
from vitrine.plans import warehouse as W
from vitrine.plans.settings import PROFILE_HOST_NEEDLE, PROFILE_STATUSES
from vitrine.session import work_dir
from vitrine.sources.tables import read_table

# columns the landing and operational tables declare or test as required
REQUIRED_COLUMNS = {
    "search_raw": ["id", "search_term_id", "data", "loaded_at"],
    "profile_raw": ["id", "profile_id", "data", "loaded_at"],
    "keyword_table": ["id", "search_term", "country", "created_at"],
    "op_profiles": ["id", "username", "status", "created_at", "updated_at"],
    "profile_keyword_links": ["profile_id", "keyword_id", "created_at"],
    "op_profile_details": ["id", "profile_id", "created_at"],
    "landed_responses": ["run_id", "ordinal", "body", "loaded_at"],
}

# declared primary and unique keys
DECLARED_KEYS = [
    ("search_raw", ["id"]),
    ("search_raw", ["search_term_id", "country_code", "loaded_at"]),
    ("profile_raw", ["id"]),
    ("profile_raw", ["profile_id", "loaded_at"]),
    ("keyword_table", ["id"]),
    ("keyword_table", ["search_term", "category", "keyword_en", "country"]),
    ("op_profiles", ["id"]),
    ("op_profiles", ["username"]),
    ("profile_keyword_links", ["profile_id", "keyword_id"]),
    ("op_profile_details", ["id"]),
]

# references (child table, column) -> (parent table, column)
REFERENCES = [
    ("profile_keyword_links", "profile_id", "op_profiles", "id"),
    ("profile_keyword_links", "keyword_id", "keyword_table", "id"),
    ("op_profile_details", "profile_id", "op_profiles", "id"),
    ("api_requests", "profile_id", "op_profiles", "id"),
]


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of every column the landing and operational tables require."""
    return Q.union_all([Q.null_counts(read_table(spark, base, t), t, cols)
                        for t, cols in REQUIRED_COLUMNS.items()])


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per declared key, the key values held more than once and the excess rows."""
    return Q.union_all([Q.key_duplicate_summary(read_table(spark, base, t), t, key)
                        for t, key in DECLARED_KEYS])


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per reference, the number of non-NULL values that resolve to no stored profile or keyword."""
    return Q.union_all([Q.orphan_count(read_table(spark, base, child), child, col,
                                       read_table(spark, base, parent), pcol)
                        for child, col, parent, pcol in REFERENCES])


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Delivery keys landed more than once, per landing table, and whether all copies are identical."""
    as_text = F.col("id").cast("string")
    landed_key = F.concat(F.col("run_id").cast("string"), F.lit(":"), F.col("ordinal").cast("string"))
    return Q.union_all([
        Q.repeated_deliveries(read_table(spark, base, "search_raw"), "search_raw", ["id"], as_text),
        Q.repeated_deliveries(read_table(spark, base, "profile_raw"), "profile_raw", ["id"], as_text),
        Q.repeated_deliveries(read_table(spark, base, "landed_responses"), "landed_responses",
                              ["run_id", "ordinal"], landed_key),
    ])


def status_violations(profiles: DataFrame, requests: DataFrame,
                      allowed: list[str] = PROFILE_STATUSES) -> DataFrame:
    """Status values outside ``allowed``: stored ones, and ones sent in PATCH bodies."""
    stored = profiles.select(F.lit("op_profiles").alias("source"), F.col("status").alias("value"))
    body = P.parse_document("body")
    sent = (requests.where(F.col("method") == "PATCH")
            .select(F.lit("api_requests").alias("source"),
                    P.variant_text(body, "status").alias("value"))
            .where(F.col("value").isNotNull()))
    both = stored.unionByName(sent)
    return (both.where(F.col("value").isNull() | ~F.col("value").isin(*allowed))
            .groupBy("source", "value").agg(F.count(F.lit(1)).alias("rows")))


def check_accepted_status(spark: SparkSession, base: str) -> DataFrame:
    """Status values outside the allowed four, stored or sent in edit requests, with their row
    counts."""
    return status_violations(read_table(spark, base, "op_profiles"),
                             read_table(spark, base, "api_requests"))


#: the declared tests: required columns, a unique column or combination, and text that a column must contain
DECLARED_TESTS = {
    "search_raw": {"not_null": ["id", "search_term_id", "data"], "unique": "id"},
    "profile_raw": {"not_null": ["id", "profile_id", "data"], "unique": "id"},
    "staged_search": {"not_null": ["id", "search_term_id"], "unique": "id"},
    "organic_results": {"not_null": ["url"], "contains": ("url", PROFILE_HOST_NEEDLE)},
    "staged_profiles": {"not_null": ["id", "profile_id"], "unique": "id"},
    "profile_catalogue": {"not_null": ["id", "username"], "unique": "id"},
    "discovered_profiles": {"not_null": ["username", "search_term_id"],
                            "combination": ["username", "search_term_id"]},
    "profile_details_history": {"not_null": ["id", "profile_id", "created_at"], "unique": "id"},
    "profile_search_terms": {"not_null": ["profile_id", "search_term_id"]},
    "profiles_with_latest_details": {"not_null": ["profile_id"], "unique": "profile_id"},
}
#: staged relations hold the rows of a raw table unchanged
STAGED = {"staged_search": "search_raw", "staged_profiles": "profile_raw"}


def declared_tests(relations: dict[str, DataFrame]) -> DataFrame:
    """The 30 declared tests over raw, staged and built relations, one failure
    count per (relation, test, columns); each relation is read once."""
    def expression(tests):
        return (tests["contains"][0], F.col(tests["contains"][0]).contains(tests["contains"][1])) \
            if "contains" in tests else None
    return Q.union_all([Q.relation_tests(relations[name], name, tests["not_null"], tests.get("unique"),
                                         tests.get("combination"), expression(tests))
                        for name, tests in DECLARED_TESTS.items()])


def row_test_figures(relation: str) -> dict[str, Column]:
    """Failure counts of a relation's declared row tests, as aggregates to take while it is written."""
    tests = DECLARED_TESTS.get(relation, {})
    figures = {f"not_null {c}": F.count_if(F.col(c).isNull()) for c in tests.get("not_null", [])}
    if "contains" in tests:
        column, text = tests["contains"]
        figures[f"expression {column}"] = F.count_if(~F.coalesce(F.col(column).contains(text), F.lit(True)))
    return figures


def tests_of_stored(spark: SparkSession, relations: dict[str, DataFrame], figures: dict[str, dict]) -> DataFrame:
    """The report of :func:`declared_tests` for tables whose row tests were counted as they were written.

    Only key columns are read, to find repeated keys, and of the raw tables the
    row groups that hold NULLs. ``figures`` has the counts by relation.
    """
    rows, checks = [], []
    for relation, tests in DECLARED_TESTS.items():
        if relation in STAGED:
            continue
        if relation in figures:
            rows += [(relation, *name.split(" "), int(figures[relation][name])) for name in row_test_figures(relation)]
        else:
            checks += [Q.test_not_null(relations[relation].where(F.col(c).isNull()), relation, c)
                       for c in tests["not_null"]]
        if "unique" in tests:
            checks.append(Q.test_unique(relations[relation], relation, tests["unique"]))
        if "combination" in tests:
            checks.append(Q.test_unique_combination(relations[relation], relation, tests["combination"]))
    rows += [tuple(row) for row in Q.union_all(checks).collect()]  # one row for each test
    for staged, raw in STAGED.items():
        tests = DECLARED_TESTS[staged]
        rows += [(staged, test, column, failures) for relation, test, column, failures in rows
                 if relation == raw and (test == "unique" or column in tests["not_null"])]
    return spark.createDataFrame(rows, "relation string, test string, columns string, failures long")


def warehouse_relations(spark: SparkSession, base: str, materialize: bool = False,
                        seed_base: str | None = None) -> dict[str, DataFrame]:
    """Raw, staged and built relations of a full warehouse build.

    With ``materialize``, the parsed organic results and the typed history are
    checkpointed once to the shared checkpoint folder, so the JSON documents
    are parsed once however many relations and tests read them.
    """
    search_raw = read_table(spark, base, "search_raw")
    profile_raw = read_table(spark, base, "profile_raw")
    organic = W.flatten_organic_results(search_raw)
    if materialize:
        work_dir(spark)
        organic = organic.checkpoint(eager=True)
    discoveries = W.discover_profiles(organic)
    catalogue = W.build_catalogue(discoveries)
    bridge = W.build_search_term_bridge(discoveries)
    history = W.build_details_history(profile_raw)
    if materialize:
        history = history.checkpoint(eager=True)
    terms = W.replay_seed_versions(read_table(spark, seed_base or base, "term_seed_versions"))
    return {
        "search_raw": search_raw,
        "profile_raw": profile_raw,
        "staged_search": search_raw.select("id", "search_term_id", "country_code", "data",
                                           "loaded_at"),
        "staged_profiles": profile_raw.select("id", "profile_id", "data", "loaded_at"),
        "organic_results": organic,
        "discovered_profiles": discoveries,
        "profile_catalogue": catalogue,
        "profile_search_terms": bridge,
        "profile_details_history": history,
        "search_term_snapshot": terms,
        "profiles_with_latest_details": W.serve_from_discoveries(discoveries, history, terms),
    }


def data_quality_tests(spark: SparkSession, base: str) -> DataFrame:
    """The 30 declared data tests over raw, staged and built relations, one failure count per test."""
    return declared_tests(warehouse_relations(spark, base, materialize=True))
