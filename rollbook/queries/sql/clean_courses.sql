SELECT course_id, title_case(coursename) AS course_name, title_case(department) AS department,
       CASE WHEN whole_number(credits) BETWEEN 1 AND 6 THEN whole_number(credits) ELSE 3 END::INTEGER AS credits,
       coalesce(title_case(instructor), 'Unknown') AS instructor
FROM (
    SELECT * FROM course_rows
    WHERE course_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY coursename, department, credits, instructor) = 1
)
