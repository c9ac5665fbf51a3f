-- Request keys, ignoring fragments and query order, and their fetch counts.
SELECT CASE WHEN strpos(split_part(request_url, '#', 1), '?') > 0 THEN split_part(split_part(request_url, '#', 1), '?', 1) || '?' || array_to_string(list_sort(string_split(substr(split_part(request_url, '#', 1), strpos(split_part(request_url, '#', 1), '?') + 1), '&')), '&') ELSE split_part(request_url, '#', 1) END AS url_key, count(*) AS n
FROM snapshot GROUP BY 1
