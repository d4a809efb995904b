SELECT metro_key, ZCTA5CE, period, batch_id, ingested_at,
       CASE WHEN nullif(regexp_extract(ZCTA5CE, '([0-9]{5})', 1), '') IS NULL THEN 'bad_key' ELSE 'bad_period' END AS reason
FROM (SELECT DISTINCT * FROM area_snapshots)
WHERE nullif(regexp_extract(ZCTA5CE, '([0-9]{5})', 1), '') IS NULL
   OR NOT coalesce(regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(period, '%Y-%m-%d') IS NOT NULL, false)
