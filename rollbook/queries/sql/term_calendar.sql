-- The terms of a year.
SELECT *
FROM (VALUES ('Spring', 1, 1, 4), ('Summer', 1, 5, 6), ('Fall', 2, 7, 12))
    AS terms(term_name, semester, first_month, last_month)
