-- Runs of absent offsets between the least and greatest offset of each topic partition.
WITH o AS (
    SELECT DISTINCT topic, "partition", "offset" FROM job_messages
), n AS (
    SELECT topic, "partition", "offset",
           lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset
    FROM o
)
SELECT topic, "partition",
       "offset" + 1                     AS gap_start,
       next_offset - 1                  AS gap_end,
       next_offset - "offset" - 1       AS missing
FROM n
WHERE next_offset > "offset" + 1
