SELECT * FROM {{site_extract}}
