-- Positions acknowledged by the producer but not landed, and landed but never acknowledged.
WITH acked AS (
    SELECT "partition", "offset", min(send_id) AS send_id
    FROM send_log
    WHERE ok AND "partition" IS NOT NULL AND "offset" IS NOT NULL
    GROUP BY "partition", "offset"
), landed AS (
    SELECT DISTINCT "partition", "offset" FROM job_messages WHERE topic = 'jobs_topic'
)
SELECT a."partition", a."offset", 'acked_missing' AS status, a.send_id
FROM acked a ANTI JOIN landed l ON a."partition" = l."partition" AND a."offset" = l."offset"
UNION ALL
SELECT l."partition", l."offset", 'unacked_landed' AS status, CAST(NULL AS BIGINT) AS send_id
FROM landed l ANTI JOIN acked a ON a."partition" = l."partition" AND a."offset" = l."offset"
