-- uses: mart_tables
SELECT cid, raw_country, country, region, matched FROM loc_std
