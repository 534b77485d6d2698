"""Tables maintained from the grade and attendance streams, with exactly-once updates and no limit on late data."""
