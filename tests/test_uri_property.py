"""Property test: Spark's URI decoding agrees with the plain-Python rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import rules_decoder as R
from windtally.functions import uri as U

TOKENS = ["a", "Z", "/", "?", "#", "&", ";", "=", "+", " ", "%", "%2", "%41", "%2B", "%zz",
          "%E4%BD%A0", "%FF", "%C3", "id", "é", "7", "-", "%3D", "%26"]

uris = st.lists(st.sampled_from(TOKENS), max_size=14).map("".join)


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(uris, min_size=1, max_size=40))
def test_decoding_matches_rules(spark, batch):
    df = spark.createDataFrame([(u,) for u in batch], "uri string")
    got = df.select(
        "uri",
        U.decode_path(F.col("uri")).alias("path"),
        U.decode_params(F.col("uri")).alias("params"),
        U.has_bad_escape(F.col("uri")).alias("bad"),
        U.first_param_value(F.col("uri"), "id").alias("first_id"),
        U.has_param(F.col("uri"), "id").alias("has_id"),
    ).collect()
    for row in got:
        path, params, bad = R.decode(row["uri"])
        assert row["bad"] == bad, row["uri"]
        assert row["path"] == path, row["uri"]
        spark_params = None if row["params"] is None else [
            (p["name"], p["value"]) for p in row["params"]]
        assert spark_params == params, row["uri"]
        want_first = None
        if params:
            matches = [v for n, v in params if n == "id"]
            want_first = matches[0] if matches else None
        assert row["first_id"] == want_first, row["uri"]
        if bad is False:
            assert row["has_id"] == any(n == "id" for n, _ in params), row["uri"]


def test_null_uri(spark):
    row = spark.createDataFrame([(None,)], "uri string").select(
        U.decode_path(F.col("uri")).alias("p"), U.decode_params(F.col("uri")).alias("q"),
        U.has_bad_escape(F.col("uri")).alias("b")).first()
    assert (row["p"], row["q"], row["b"]) == (None, None, None)
