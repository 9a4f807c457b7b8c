SELECT * EXCLUDE (total_discount_abs, reject_reason) FROM labelled_lines
