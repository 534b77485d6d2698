-- The rows of the master table that have a score.
SELECT * FROM student_performance_master WHERE average_score IS NOT NULL
