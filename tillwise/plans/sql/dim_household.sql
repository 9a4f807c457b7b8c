SELECT household_key,
    coalesce(age_desc, 'Unknown') AS age_desc,
    coalesce(marital_status_code, 'Unknown') AS marital_status_code,
    coalesce(income_desc, 'Unknown') AS income_desc,
    coalesce(homeowner_desc, 'Unknown') AS homeowner_desc,
    coalesce(hh_comp_desc, 'Unknown') AS hh_comp_desc,
    coalesce(household_size_desc, 'Unknown') AS household_size_desc,
    coalesce(kid_category_desc, 'Unknown') AS kid_category_desc
FROM (SELECT DISTINCT household_key FROM transaction_data)
LEFT JOIN hh_demographic USING (household_key)
