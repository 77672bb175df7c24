SELECT region_id, trim(region_name, ' ') AS region_name, trim(country, ' ') AS country
FROM bronze_regions
WHERE region_id IS NOT NULL AND trim(region_name, ' ') <> '' AND trim(country, ' ') <> ''
