SELECT period AS raw,
       CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(period, '%Y-%m-%d') AS TIMESTAMP) END AS period,
       count(*) AS n_rows
FROM area_snapshots WHERE period IS NOT NULL GROUP BY period
