-- Successfully fetched pages.
SELECT page_id, request_url, url, status, fetched_at, html
FROM snapshot WHERE status BETWEEN 200 AND 299
