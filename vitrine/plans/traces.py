"""What landed data holds about a shop, and the data without it.

A shop is named by its username in lower case. Its traces are the scrapes that
returned or requested its handle, and the search results whose URL leads to it
under either username rule. Documents without such a trace keep their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import payloads as P
from vitrine.functions.urls import first_path_segment, operational_username, path_segments, positional_username
from vitrine.operators.changes import sent_if_few
from vitrine.plans.settings import PROFILE_HOST_NEEDLE

RESULTS = "organicResults"


def _names(*usernames: Column) -> Column:
    return F.array_distinct(F.filter(F.array(*(F.lower(name) for name in usernames)), lambda name: name.isNotNull()))


def names_of_scrape(payload: Column) -> Column:
    """Shops that a scrape is about: the returned username and the requested handle."""
    return _names(P.variant_text(payload, "username"), first_path_segment(P.variant_text(payload, "inputUrl")))


def names_of_result(result: Column) -> Column:
    """Shops that a search result leads to, under either username rule."""
    url = P.variant_text(result, "url")
    parsed = F.when(P.variant_is_string(result, "url"), operational_username(path_segments(url)))
    return F.when(url.contains(PROFILE_HOST_NEEDLE), _names(positional_username(url), parsed))


def result_array(response: Column) -> Column:
    return P.variant_array(P.variant_field(response, RESULTS))


def scrape_traces(profile_raw: DataFrame, names: DataFrame) -> DataFrame:
    """(id, name) of the raw scrapes about one of ``names``."""
    return (profile_raw.select("id", F.explode(names_of_scrape(F.try_parse_json("data"))).alias("name"))
            .join(names, "name", "left_semi").distinct())


def result_traces(search_raw: DataFrame, names: DataFrame) -> DataFrame:
    """(id, position, name) of the raw search results that lead to one of ``names``."""
    return (search_raw.select("id", F.posexplode(result_array(F.try_parse_json("data"))).alias("position", "result"))
            .select("id", "position", F.explode(names_of_result(F.col("result"))).alias("name"))
            .join(names, "name", "left_semi").distinct())


def landed_traces(landed: DataFrame, names: DataFrame) -> DataFrame:
    """(run_id, ordinal, item_index, position, name) of traces in landed responses; ``position``
    is the result's place in a search payload and NULL for a scrape."""
    items = (landed.select("run_id", "kind", "ordinal",
                           F.posexplode(P.variant_array(F.try_parse_json("body"))).alias("item_index", "item")))
    place = ["run_id", "ordinal", "item_index"]
    scrapes = (items.where(F.col("kind") == "details")
               .select(*place, F.lit(None).cast("int").alias("position"), F.explode(names_of_scrape(F.col("item"))).alias("name")))
    results = (items.where(F.col("kind") == "search")
               .select(*place, F.posexplode(result_array(F.col("item"))).alias("position", "result"))
               .select(*place, "position", F.explode(names_of_result(F.col("result"))).alias("name")))
    return scrapes.unionByName(results).join(names, "name", "left_semi").distinct()


def _without_results(response: Column, dropped: Column) -> Column:
    """A search response as JSON text without the results at the ``dropped`` positions."""
    fields = response.cast("map<string,variant>")
    kept = F.filter(result_array(response), lambda _, position: ~F.array_contains(dropped, position))
    return F.to_json(F.to_variant_object(F.map_concat(
        F.map_filter(fields, lambda key, _: key != RESULTS),
        F.create_map(F.lit(RESULTS), F.to_variant_object(kept)))))


def clean_scrapes(profile_raw: DataFrame, traces: DataFrame) -> DataFrame:
    """The raw scrapes without those in ``traces``, every copy included."""
    return profile_raw.join(sent_if_few(traces.select("id").distinct()), "id", "left_anti").select(*profile_raw.columns)


def clean_searches(search_raw: DataFrame, traces: DataFrame) -> DataFrame:
    """The raw searches without the results in ``traces``. Other results stay."""
    dropped = traces.groupBy("id").agg(F.collect_set("position").alias("dropped"))
    data = F.when(F.col("dropped").isNull(), F.col("data")).otherwise(
        _without_results(F.try_parse_json("data"), F.col("dropped")))
    return search_raw.join(sent_if_few(dropped), "id", "left").withColumn("data", data).select(*search_raw.columns)


def clean_landed(landed: DataFrame, traces: DataFrame) -> DataFrame:
    """The landed responses without the scrapes and results in ``traces``.

    Payloads that stay keep the text they were written with.
    """
    dropped = (traces.groupBy("run_id", "ordinal", "item_index").agg(F.collect_set("position").alias("positions"))
               .groupBy("run_id", "ordinal")
               .agg(F.map_from_entries(F.collect_list(F.struct("item_index", "positions"))).alias("dropped")))
    values = P.variant_array(F.try_parse_json("body"))
    texts = F.from_json("body", "array<string>")  # strings lose their quotes, everything else is as written

    def text(value: Column, index: Column) -> Column:
        plain = F.when(P.json_type(value) == "string", F.to_json(value)).otherwise(
            F.coalesce(F.get(texts, index), F.lit("null")))
        positions = F.element_at("dropped", index)
        return (F.when(positions.isNull(), plain)
                .when(F.col("kind") == "search", _without_results(value, positions)))

    kept = F.filter(F.transform(values, text), lambda item: item.isNotNull())
    body = F.when(F.col("dropped").isNull(), F.col("body")).otherwise(
        F.concat(F.lit("["), F.array_join(kept, ","), F.lit("]")))
    return (landed.join(sent_if_few(dropped), ["run_id", "ordinal"], "left")
            .withColumn("body", body).select(*landed.columns))
