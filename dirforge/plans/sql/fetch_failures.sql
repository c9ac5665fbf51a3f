-- Fetches that failed.
SELECT page_id, request_url, url, status
FROM snapshot WHERE NOT (status BETWEEN 200 AND 299)
