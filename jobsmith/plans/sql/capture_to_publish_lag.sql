-- Seconds from a stored posting's capture to the first message carrying the same five fields.
WITH texts AS (
    SELECT "timestamp", decode(value, 'replace') AS txt FROM job_messages
), valid AS (
    SELECT "timestamp", CASE WHEN json_valid(txt) THEN txt END AS js FROM texts
), objects AS (
    SELECT "timestamp", CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM valid
), decoded AS (
    SELECT "timestamp",
           CASE json_type(obj, '$.Title') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.Title')
                WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.Title')::VARCHAR END AS Title,
           CASE json_type(obj, '$.Salary') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.Salary')
                WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.Salary')::VARCHAR END AS Salary,
           CASE json_type(obj, '$.Location') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.Location')
                WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.Location')::VARCHAR END AS Location,
           CASE json_type(obj, '$.Experience') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.Experience')
                WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.Experience')::VARCHAR END AS Experience,
           CASE json_type(obj, '$.Description') WHEN 'VARCHAR' THEN json_extract_string(obj, '$.Description')
                WHEN 'NULL' THEN NULL ELSE json_extract(obj, '$.Description')::VARCHAR END AS Description,
           CASE WHEN json_type(obj, '$.ingestion_time') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                THEN json_extract(obj, '$.ingestion_time')::DOUBLE END AS ingestion_time
    FROM objects
), firsts AS (
    SELECT s.seq, s.captured_at, min(m."timestamp") AS first_published
    FROM posting_sheet s JOIN decoded m ON s.Title IS NOT DISTINCT FROM m.Title AND s.Salary IS NOT DISTINCT FROM m.Salary AND s.Location IS NOT DISTINCT FROM m.Location AND s.Experience IS NOT DISTINCT FROM m.Experience AND s.Description IS NOT DISTINCT FROM m.Description
    GROUP BY s.seq, s.captured_at
)
SELECT seq, timezone('UTC', captured_at) AS captured_at, timezone('UTC', first_published) AS first_published,
       (epoch_us(first_published) - epoch_us(captured_at)) / 1e6 AS lag_seconds
FROM firsts
