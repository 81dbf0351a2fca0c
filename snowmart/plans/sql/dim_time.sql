-- uses: mart_tables
SELECT * FROM dim_time
