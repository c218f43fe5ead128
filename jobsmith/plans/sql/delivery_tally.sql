-- Per producer batch: sends that succeeded, failed (false or unknown) and all sends.
SELECT batch_id,
       count(*) FILTER (WHERE ok)                      AS successful,
       count(*) FILTER (WHERE ok IS NULL OR NOT ok)    AS failed,
       count(*)                                        AS total
FROM send_log
GROUP BY batch_id
