-- CSV cannot tell an empty text from a null; everything else comes back as it was.
SELECT product_id,
    manufacturer,
    nullif(department, '') AS department,
    nullif(brand, '') AS brand,
    nullif(commodity_desc, '') AS commodity_desc,
    nullif(sub_commodity_desc, '') AS sub_commodity_desc
FROM product
