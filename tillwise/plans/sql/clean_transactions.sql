SELECT * EXCLUDE (reject_reason) FROM labelled_lines WHERE reject_reason IS NULL
