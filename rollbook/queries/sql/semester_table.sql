SELECT *, year || '-S' || semester AS period FROM average_marks_by_semester
