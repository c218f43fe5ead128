"""Spreading the postings topic over new partitions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from jobsmith.operators.ordered import sums_before
from jobsmith.operators.rebalance import spread_evenly
from jobsmith.plans import common as C
from jobsmith.schemas import POSTING_FIELDS


def test_postings_stay_together_and_partitions_are_even(spark, medium):
    rows = spread_evenly(C.job_envelopes(spark, medium), 6).collect()
    content = {}
    for r in C.decoded_landed(spark, medium).collect():
        posting = tuple(r[f] for f in POSTING_FIELDS)
        content[r.topic, r.partition, r.offset] = posting if any(v is not None for v in posting) else None
    assert sorted((r.source_topic, r.source_partition, r.source_offset) for r in rows) == sorted(content)

    places, by_partition = defaultdict(set), defaultdict(list)
    for r in rows:
        place = r.source_topic, r.source_partition, r.source_offset
        places[content[place]].add(r.partition)
        by_partition[r.partition].append((r.offset, r.timestamp, *place))
    assert all(len(p) == 1 for posting, p in places.items() if posting is not None)
    most = max(n for posting, n in Counter(content.values()).items() if posting is not None)
    for partition, held in by_partition.items():
        assert 0 <= partition < 6 and len(held) <= math.ceil(len(rows) / 6) + most
        held.sort()
        assert [h[0] for h in held] == list(range(len(held)))
        assert [h[1:] for h in held] == sorted(h[1:] for h in held)


def test_sums_before_cross_the_borders_of_slices(spark):
    rows = [("a" if k % 5 else "b", k, k % 7) for k in range(300)]
    found = sums_before(spark.createDataFrame(rows, "g string, at long, n long"), "g", ("at",), "n", "before", slices=7)
    for r in found.collect():
        assert r.before == sum(n for g, at, n in rows if g == r.g and at < r.at)
