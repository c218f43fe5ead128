-- The twenty message keys with most landed envelopes (NULL keys as one group).
WITH m AS (
    SELECT DISTINCT key, topic, "partition", "offset" FROM job_messages
), g AS (
    SELECT key, count(*) AS rows, count(DISTINCT "partition") AS partitions
    FROM m GROUP BY key
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, key ASC NULLS FIRST) AS INTEGER) AS rank,
       CAST(decode(key) AS VARCHAR) AS key_text,
       rows,
       rows / (SELECT count(*) FROM m)::DOUBLE AS share,
       CAST(partitions AS INTEGER) AS partitions
FROM g
ORDER BY rows DESC, key ASC NULLS FIRST
LIMIT 20
