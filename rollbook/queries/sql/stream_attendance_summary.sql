SELECT *, attendance_percentage < 65 AS low_attendance FROM attendance_summary
