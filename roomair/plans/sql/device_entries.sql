SELECT * EXCLUDE (object), object ->> '$.product.slug' AS product_slug,
       object ->> 'softwareVersion' AS software_version,
       try_cast(object ->> 'online' AS BOOLEAN) AS online, object ->> 'lastHeard' AS last_heard
FROM {{accepted_entries}}
