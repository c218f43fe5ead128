"""Withdrawn postings, posting journeys and the cost of incidents against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from jobsmith.functions.html import parse_page
from jobsmith.operators.impact import incident_impact
from jobsmith.operators.lifecycle import STAGES, posting_journey, withdrawn_postings
from jobsmith.operators.pages import POSTING_PREFIX
from jobsmith.plans import common as C
from jobsmith.schemas import POSTING_FIELDS
from jobsmith.sources.tables import read_table


def fields(row):
    return tuple(row[f] for f in POSTING_FIELDS)


def messages_by_content(landed):
    times = defaultdict(dict)
    for r in landed.collect():
        if any(v is not None for v in fields(r)):
            times[fields(r)][r.topic, r.partition, r.offset] = r.kafka_timestamp
    return times


def contents_by_url(sheet):
    contents = defaultdict(set)
    for r in sheet.collect():
        if r.url is not None and any(v is not None for v in fields(r)):
            contents[r.url].add(fields(r))
    return contents


def test_withdrawn_postings(spark, medium):
    pages, sheet = read_table(spark, medium, C.CRAWL_PAGES), read_table(spark, medium, C.POSTING_SHEET)
    # Some pages are made to be gone a day after each fetch, and messages to be sent 60 days later than they were.
    landed = C.decoded_landed(spark, medium).withColumn("kafka_timestamp", F.expr("kafka_timestamp + interval 60 days"))
    last = pages.selectExpr("page_id + 10000000 as page_id", "url", "fetched_at + interval 1 day as fetched_at", "404 as status", "'' as html")
    pages = pages.unionByName(last.filter("crc32(url) % 3 = 0"))
    found = {r.url: tuple(r)[1:] for r in withdrawn_postings(pages, sheet, landed, POSTING_PREFIX).collect()}

    fetches = defaultdict(list)
    for r in pages.select("url", "fetched_at", "page_id", "status").collect():
        if r.url.startswith(POSTING_PREFIX) and r.status in (200, 404):
            fetches[r.url].append((r.fetched_at, r.page_id, r.status))
    times, contents, true = messages_by_content(landed), contents_by_url(sheet), {}
    for url, seen in fetches.items():
        seen.sort()
        if seen[-1][2] != 404:
            continue
        there = max((n for n, fetch in enumerate(seen) if fetch[2] == 200), default=-1)
        gone = seen[there + 1][0]
        sent = [t for content in contents[url] for t in times[content].values()]
        true[url] = (seen[there][0] if there >= 0 else None, gone, sum(t > gone for t in sent), max(sent, default=None))
    assert found == true and sum(v[2] for v in true.values()) > 0


def test_posting_journey(spark, medium):
    pages, sheet = read_table(spark, medium, C.CRAWL_PAGES), read_table(spark, medium, C.POSTING_SHEET)
    landed = C.decoded_landed(spark, medium)
    found = {r.url: tuple(r)[1:] for r in posting_journey(pages, sheet, landed, POSTING_PREFIX).collect()}

    times: dict[str, dict[str, list]] = defaultdict(lambda: {stage: [] for stage in STAGES})
    for r in pages.collect():
        own = times[r.url]
        if r.status != 200:
            continue
        own["fetched"].append(r.fetched_at)
        page = parse_page(r.html)
        if page and page["title"] is not None and page["description"] is not None:
            own["extracted"].append(r.fetched_at)
        for link in page["job_links"] if page else ():
            times[link]["linked"].append(r.fetched_at)
    for r in sheet.collect():
        if r.url is not None:
            times[r.url]["stored"].append(r.captured_at)
    sent = messages_by_content(landed)
    for url, contents in contents_by_url(sheet).items():
        times[url]["published"] = [t for content in contents for t in sent[content].values()]
    true = {}
    for url, own in times.items():
        if url.startswith(POSTING_PREFIX):
            firsts = [min(own[stage], default=None) for stage in STAGES]
            true[url] = (*firsts, next((stage for stage, t in zip(STAGES, firsts) if t is None), None))
    assert found == true


def test_incident_impact(spark):
    def at(minute: int) -> dt.datetime:
        return dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minute)

    gap = dt.timedelta(minutes=30)
    incidents = [("a", at(100), at(400)), ("a", at(900), at(900)), (None, at(130), at(131)), ("b", at(5000), at(5001))]
    sends = [(k * 7, [True, False, None][k % 3], k % 2, k if k % 5 else None) for k in range(200)]
    landed = [("jobs_topic", k % 2, k) for k in range(0, 200, 4)] * 2 + [("other", 1, 1)]
    found = incident_impact(
        spark.createDataFrame(incidents, "logger string, started_at timestamp, ended_at timestamp"),
        spark.createDataFrame([(at(minute), ok, p, o) for minute, ok, p, o in sends], "sent_at timestamp, ok boolean, partition int, offset long"),
        spark.createDataFrame(landed, "topic string, partition int, offset long"),
        gap,
    )
    true = set()
    for logger, start, end in incidents:
        near = [s for s in sends if start - gap <= at(s[0]) <= end + gap]
        lost = [s for s in near if s[1] and s[3] is not None and ("jobs_topic", *s[2:]) not in landed]
        true.add((logger, start, end, len(near), sum(s[1] is False for s in near), sum(s[1] is None for s in near), len(lost)))
    assert set(map(tuple, found.collect())) == true
