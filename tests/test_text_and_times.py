"""Percent-decoding of unusual sequences, and UTC text on days when clocks change."""

import pytest
from pyspark.sql import functions as F

from vitrine.functions.text import decode_uri_component
from vitrine.functions.times import utc_text


def test_only_valid_sequences_are_decoded(spark):
    cases = {"%EF%BF%BD": "�", "a%20b": "a b", "%๑๒": "%๑๒", "%ff": "%ff", "50%": "50%",
             "�%ff": "�%ff", "+": "+"}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", decode_uri_component(F.col("t")).alias("d"))
    assert {row.t: row.d for row in rows.collect()} == cases


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin", "UTC"])
def test_utc_text_on_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2025-03-09 02:30:00", "2025-03-30 02:30:00.25", "2025-11-02 01:30:00", "1969-12-31 23:59:59.5"]
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
            "t", utc_text(F.concat("t", F.lit("Z")).cast("timestamp")).alias("u")).collect()
        assert [row.t for row in rows] == [row.u for row in rows]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
