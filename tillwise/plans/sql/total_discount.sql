SELECT * EXCLUDE (date, reject_reason) FROM labelled_lines
