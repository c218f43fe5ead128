-- Per UTC day: landed messages, distinct contents among them, and postings first seen that day.
WITH envelopes AS (
    SELECT DISTINCT value, topic, "partition", "offset", "timestamp" FROM job_messages
), texts AS (
    SELECT "partition", "offset", "timestamp", decode(value, 'replace') AS txt FROM envelopes
), valid AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_valid(txt) THEN txt END AS js FROM texts
), objects AS (
    SELECT "partition", "offset", "timestamp", CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM valid
), decoded AS (
    SELECT "partition", "offset", "timestamp",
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
), contents AS (
    SELECT *,
           row_number() OVER (w ORDER BY "timestamp", "partition", "offset") AS rn,
           min("timestamp") OVER w AS first_seen,
           max("timestamp") OVER w AS last_seen,
           count(*) OVER w AS sends
    FROM decoded
    WHERE NOT (Title IS NULL AND Salary IS NULL AND Location IS NULL AND Experience IS NULL AND Description IS NULL)
    WINDOW w AS (PARTITION BY Title, Salary, Location, Experience, Description)
), daily AS (
    SELECT CAST(timezone('UTC', e."timestamp") AS DATE) AS day, count(*) AS messages
    FROM envelopes e GROUP BY 1
), daily_contents AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
           count(DISTINCT struct_pack(Title, Salary, Location, Experience, Description)) AS contents
    FROM decoded WHERE NOT (Title IS NULL AND Salary IS NULL AND Location IS NULL AND Experience IS NULL AND Description IS NULL) GROUP BY 1
), fresh AS (
    SELECT CAST(timezone('UTC', first_seen) AS DATE) AS day, count(*) AS new_postings
    FROM contents WHERE rn = 1 GROUP BY 1
)
SELECT d.day, d.messages, coalesce(c.contents, 0) AS contents, coalesce(f.new_postings, 0) AS new_postings
FROM daily d
LEFT JOIN daily_contents c ON c.day = d.day
LEFT JOIN fresh f ON f.day = d.day
