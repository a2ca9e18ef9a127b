"""End-to-end batch jobs that connect operators to tables. Each is safe to rerun after an interruption."""
