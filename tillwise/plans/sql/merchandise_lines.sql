-- The lines that are neither fuel nor points.
SELECT * FROM labelled_lines WHERE coalesce(reject_reason, '') NOT IN ('fuel', 'points')
