-- Latest fetch of every url (ties: highest page_id) with the url's number of fetches.
SELECT url, page_id, timezone('UTC', fetched_at) AS fetched_at, status, fetches
FROM (
    SELECT url, page_id, fetched_at, status,
           count(*) OVER (PARTITION BY url) AS fetches,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages
)
WHERE rn = 1
