-- The listing start URL of each crawl seed.
SELECT seed, 'https://finder.directory.example/therapists/' || replace(lower(seed), ' ', '-') AS url
FROM seeds
