SELECT shoppers,
    demographic_rows,
    coalesce(100 * demographic_rows / nullif(shoppers, 0), 0) AS coverage_pct,
    shoppers_with_age
FROM (
    SELECT count(*) AS shoppers,
        (SELECT count(*) FROM hh_demographic) AS demographic_rows,
        count(*) FILTER (age_desc <> 'Unknown') AS shoppers_with_age
    FROM dim_household
)
