SELECT region_id, region_name, country FROM silver_regions
