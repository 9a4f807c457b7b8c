SELECT count(*) AS raw_rows,
    count(*) FILTER (reject_reason IN ('fuel', 'points')) AS removed_rows,
    raw_rows - removed_rows AS remaining_rows,
    max(quantity) AS raw_max_quantity,
    (SELECT max(quantity) FROM merchandise_lines) AS remaining_max_quantity
FROM labelled_lines
