WITH spellings AS (
  SELECT lower(trim(spelling, ' ')) AS sp, min(country) AS country, min(region) AS region FROM country_map GROUP BY 1
),
records AS (
  SELECT cid, extract_date, max(loc_id) AS loc_id
  FROM erp_location_extracts GROUP BY cid, extract_date
),
latest AS (
  SELECT DISTINCT r.cid, r.extract_date, trim(e.cntry, ' ') AS text
  FROM records r JOIN erp_location_extracts e ON e.loc_id = r.loc_id AND e.cid = r.cid AND e.extract_date = r.extract_date
),
placed AS (
  SELECT cid, extract_date,
         CASE WHEN s.sp IS NOT NULL THEN s.country WHEN coalesce(text, '') = '' THEN 'Unknown' ELSE text END AS country,
         coalesce(s.region, 'Unknown') AS region
  FROM latest LEFT JOIN spellings s ON s.sp = lower(text)
),
starts AS (
  SELECT * FROM placed
  WINDOW w AS (PARTITION BY cid ORDER BY extract_date)
  QUALIFY row(country, region) IS DISTINCT FROM row(lag(country) OVER w, lag(region) OVER w)
),
history AS (
  SELECT CAST(row_number() OVER (ORDER BY cid, extract_date) AS INTEGER) AS customer_location_id, cid AS customer_key,
         country, region, extract_date AS valid_from,
         CAST(lead(extract_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, lead(extract_date) OVER w IS NULL AS is_current
  FROM starts WINDOW w AS (PARTITION BY cid ORDER BY extract_date)
)
SELECT customer_key, valid_from AS changed_on, lag(country) OVER w AS old_country, lag(region) OVER w AS old_region,
       country AS new_country, region AS new_region
FROM history
WINDOW w AS (PARTITION BY customer_key ORDER BY valid_from)
QUALIFY lag(customer_key) OVER w IS NOT NULL
