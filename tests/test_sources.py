"""File sources: the seed CSV, landed JSON lines and request files."""

import json
import os
import tempfile

import pytest

from tests.conftest import data_dir
from vitrine.plans import operational
from vitrine.sources.files import (keyword_rows, load_seed_csv, read_landed_responses,
                                   write_requests)


def test_seed_csv_reads_quotes_and_thai_text(spark):
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "search_terms.csv")
    # made-up seed rows for the test
    with open(path, "w", encoding="utf-8") as f:
        f.write("category,search_term,search_term_en,country\n")
        f.write('Vitamins,"vitamin shop, bangkok",vitamin shop bangkok,th\n')
        f.write('Collagen,คอลลาเจน ของแท้,"collagen ""genuine""",th\n')
        f.write('Herbal,ginseng shop,,sg\n')
    rows = [tuple(r) for r in load_seed_csv(spark, path).collect()]
    assert rows == [("Vitamins", "vitamin shop, bangkok", "vitamin shop bangkok", "th"),
                    ("Collagen", "คอลลาเจน ของแท้", 'collagen "genuine"', "th"),
                    ("Herbal", "ginseng shop", None, "sg")]


def test_landed_json_lines_round_trip_and_reject_malformed(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    good = os.path.join(folder, "good.json")
    with open(good, "w", encoding="utf-8") as f:
        for i in range(3):
            f.write(json.dumps({"run_id": 7, "kind": "search", "ordinal": i,
                                "body": json.dumps([{"organicResults": []}]),
                                "loaded_at": "2025-03-21T06:17:16Z"}) + "\n")
    df = read_landed_responses(spark, good)
    assert df.count() == 3 and df.columns == ["run_id", "kind", "ordinal", "body", "loaded_at"]
    assert operational.split_landed_items(df).count() == 3
    bad = os.path.join(folder, "bad.json")
    with open(bad, "w", encoding="utf-8") as f:
        f.write('{"run_id": 1, "kind": "search", "ordinal": 0, "body": "[]"\n')  # cut short
    with pytest.raises(Exception):
        read_landed_responses(spark, bad).collect()


def test_request_files_keep_ordinals(spark):
    out = tempfile.mkdtemp(prefix="requests-") + "/search"
    requests = operational.search_request_build(spark, data_dir("sf0.01"))
    write_requests(requests, out)
    back = spark.read.json(out)
    assert back.count() == requests.count()
    assert sorted(r.ordinal for r in back.select("ordinal").collect()) == list(range(back.count()))


def test_keyword_rows_take_the_callers_country(spark):
    df = keyword_rows(spark, [("Vitamins", "vitamin c", "vitamin c")], "th")
    assert [tuple(r) for r in df.collect()] == [("Vitamins", "vitamin c", "vitamin c", "th")]
