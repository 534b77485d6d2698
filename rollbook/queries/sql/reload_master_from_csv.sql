SELECT * FROM student_performance_master
