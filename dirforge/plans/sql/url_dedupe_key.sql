-- Each feed row's website and its deduplication key.
SELECT row_pos, coalesce(website, website_link) AS website, CASE WHEN coalesce(website, website_link) IS NULL OR coalesce(website, website_link) = '#' THEN NULL ELSE trim(regexp_replace(lower(coalesce(website, website_link)), '^(https?://)?(www\.)?', ''), '/') END AS normalized_website
FROM feed_records
