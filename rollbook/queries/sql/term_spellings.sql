-- The spellings under which a term is entered, in title case.
SELECT *
FROM (VALUES ('Spring', 'Spring'), ('1', 'Spring'), ('Semester 1', 'Spring'), ('Summer', 'Summer'),
             ('Fall', 'Fall'), ('2', 'Fall'), ('Semester 2', 'Fall')) AS spellings(spelling, term_name)
