SELECT student_id, title_case(firstname) AS first_name, title_case(lastname) AS last_name,
       CASE lower(trimmed(gender)) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
       iso_date(dateofbirth) AS date_of_birth, title_case(major) AS major,
       coalesce(recorded_gpa, avg(recorded_gpa) OVER (), 2.75) AS gpa
FROM surviving_students
