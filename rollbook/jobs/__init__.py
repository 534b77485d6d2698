"""File-based batch jobs. Each can be safely rerun after an interruption."""
