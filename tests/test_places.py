"""Place names of location texts, all made up."""

from __future__ import annotations

import unicodedata

from jobsmith.operators.places import named_places

CASES = {
    "Hồ Chí Minh & 3 nơi khác": ["hồ chí minh"],
    " TP.HCM,  HÀ  NỘI , hồ chí minh": ["hồ chí minh", "hà nội"],
    unicodedata.normalize("NFD", "Đà Nẵng, đà nẵng"): ["đà nẵng"],
    "Bà Rịa - Vũng Tàu & Toàn quốc": ["bà rịa - vũng tàu", "toàn quốc"],
    "12nơi khác, 3  nơi khác,, &": [],
    "vài nơi khác": ["vài nơi khác"],
    "": [],
    None: [],
}


def test_every_place_is_named_once_in_order(spark):
    rows = [(0, n, text) for n, text in enumerate(CASES)]
    found = named_places(spark.createDataFrame(rows, "source_partition int, source_offset long, Location string")).collect()
    for n, places in enumerate(CASES.values()):
        assert sorted((r.position, r.place) for r in found if r.source_offset == n) == list(enumerate(places, 1))
