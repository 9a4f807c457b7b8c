SELECT * EXCLUDE (date, total_discount_abs, reject_reason)
FROM labelled_lines
WHERE coalesce(reject_reason, '') <> 'fuel'
