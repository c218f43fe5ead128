-- One envelope per (topic, partition, offset); copies sharing those are identical.
SELECT DISTINCT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM job_messages
