SELECT ZCTA5CE AS raw, nullif(regexp_extract(ZCTA5CE, '([0-9]{5})', 1), '') AS zcta, count(*) AS n_rows
FROM area_snapshots WHERE ZCTA5CE IS NOT NULL GROUP BY ZCTA5CE
