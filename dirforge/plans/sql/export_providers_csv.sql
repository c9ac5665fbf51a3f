-- Provider records in the 13-column export layout.
SELECT name, phone, email, website_link, address, state, zipcode, specialties, therapy_types,
       self_description, array_to_string(tags, ',') AS tags, social_links, source_url
FROM provider_records
