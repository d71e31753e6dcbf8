"""Values that are not exactly one JSON object. All texts are made up for the test."""

from __future__ import annotations

import pytest

from ordertally.functions.decode import decode_orders

MALFORMED = ['{"itemid": 1} trailing', '{"itemid": 1}{"itemid": 2}', "{'itemid': 1}", "   ", '{"itemid": 1}]']


@pytest.fixture(scope="module")
def decoded(spark):
    texts = [*MALFORMED, '{"region": true, "itemid": 7}', '{"region": {"a": 1}, "itemid": 7}',
             '{"region": [1], "itemid": 7}', '{"timestamp": "2024-05-06T10:11Z"}',
             '{"timestamp": "2024-05-06T10:11:12+0800"}', '{"itemid": 5, "note": {"a": "}"}}\n', "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, value string")
    found = decode_orders(rows, "value", ["n"]).selectExpr("*", "unix_seconds(timestamp) as second")
    return {texts[r.n]: r for r in found.collect()}


@pytest.mark.parametrize("text", MALFORMED)
def test_other_than_one_object_is_malformed(decoded, text):
    assert decoded[text].malformed and decoded[text].itemid is None


def test_regions_are_text_or_numbers(decoded):
    for text, row in decoded.items():
        if text and "region" in text:
            assert (row.malformed, row.region, row.itemid) == (True, None, 7)


def test_times_without_seconds_or_with_a_plain_zone(decoded):
    assert decoded['{"timestamp": "2024-05-06T10:11Z"}'].second == 1714990260
    assert decoded['{"timestamp": "2024-05-06T10:11:12+0800"}'].second == 1714961472


def test_nested_and_empty_values_stay_clean(decoded):
    assert (decoded['{"itemid": 5, "note": {"a": "}"}}\n'].itemid, decoded[""].malformed, decoded[None].malformed) == (
        5, False, False)
