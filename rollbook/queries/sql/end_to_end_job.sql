SELECT (SELECT count(*) FROM average_marks_by_subject) AS subject_summaries,
       (SELECT count(*) FROM average_marks_by_semester) AS semester_summaries,
       (SELECT count(*) FROM high_performing_students) AS high_students,
       (SELECT count(*) FROM low_performing_students) AS low_students,
       (SELECT count(*) FROM at_risk_students) AS at_risk_students,
       (SELECT min(average_mark) FROM average_marks_by_semester) AS lowest_semester_mark,
       (SELECT max(average_mark) FROM average_marks_by_semester) AS highest_semester_mark,
       (SELECT risk_factor FROM risk_factor_counts ORDER BY count DESC, risk_factor LIMIT 1) AS leading_risk_factor
