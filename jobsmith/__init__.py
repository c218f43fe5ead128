"""jobsmith: a PySpark engine that turns raw job postings into analysis-ready tables.

Postings arrive as crawled HTML pages, stored sheets, JSON archives and keyed JSON
messages on a postings topic; service logs arrive on a logs topic.  Every stage is a
DataFrame -> DataFrame (or Column -> Column) function, so the same code runs as a
batch job over stored envelopes or as a Structured Streaming query.
"""

__version__ = "0.1.0"
