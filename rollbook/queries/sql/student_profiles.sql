SELECT profile, student_id, full_name, major, overall_average_score, overall_attendance_percentage, failed_courses
FROM (
    SELECT 'top' AS profile, * FROM top_10_students WHERE overall_average_score >= 85
    UNION ALL SELECT 'bottom', * FROM bottom_10_students WHERE overall_average_score < 60
)
