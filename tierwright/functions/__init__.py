"""Row-level column expressions shared by all rules and reports."""
