SELECT attribute,
    attribute_value,
    count(*) AS households,
    row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, attribute_value)::INT AS position
FROM (
    SELECT unnest(['age_desc', 'income_desc', 'hh_comp_desc']) AS attribute,
        unnest([age_desc, income_desc, hh_comp_desc]) AS attribute_value
    FROM hh_demographic
)
WHERE attribute_value IS NOT NULL
GROUP BY attribute, attribute_value
