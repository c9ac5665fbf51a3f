-- The latest usable fetch of each request key.
WITH ranked AS (
  SELECT CASE WHEN strpos(split_part(request_url, '#', 1), '?') > 0 THEN split_part(split_part(request_url, '#', 1), '?', 1) || '?' || array_to_string(list_sort(string_split(substr(split_part(request_url, '#', 1), strpos(split_part(request_url, '#', 1), '?') + 1), '&')), '&') ELSE split_part(request_url, '#', 1) END AS url_key, page_id, request_url, url, fetched_at,
         row_number() OVER (PARTITION BY CASE WHEN strpos(split_part(request_url, '#', 1), '?') > 0 THEN split_part(split_part(request_url, '#', 1), '?', 1) || '?' || array_to_string(list_sort(string_split(substr(split_part(request_url, '#', 1), strpos(split_part(request_url, '#', 1), '?') + 1), '&')), '&') ELSE split_part(request_url, '#', 1) END
                            ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM snapshot
  WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL
)
SELECT url_key, page_id, request_url, url, fetched_at FROM ranked WHERE rn = 1
