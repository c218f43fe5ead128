-- The parsed layer: each envelope's key text, its five posting fields,
-- ingestion_time and message time; undecodable values give NULL fields.
WITH texts AS (
    SELECT key, "timestamp", decode(value, 'replace') AS txt FROM job_messages
), valid AS (
    SELECT key, "timestamp", CASE WHEN json_valid(txt) THEN txt END AS js FROM texts
), objects AS (
    SELECT key, "timestamp", CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM valid
), decoded AS (
    SELECT key, "timestamp",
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
)
SELECT CAST(decode(key, 'replace') AS VARCHAR) AS job_key,
       Title, Salary, Location, Experience, Description, ingestion_time,
       timezone('UTC', "timestamp") AS kafka_timestamp
FROM decoded
