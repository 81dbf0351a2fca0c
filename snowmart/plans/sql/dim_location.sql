-- uses: mart_tables
SELECT location_id, country, region FROM dim_location
