-- Standard fields taken from the first non-null alias.
SELECT source_rank, row_pos, coalesce(name, clinic_name, title) AS name, coalesce(phone, detailed_phone, phone_number) AS phone, coalesce(website, website_link) AS website,
       coalesce(address, detailed_address) AS address
FROM feed_records
