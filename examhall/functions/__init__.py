"""Column expressions: grading, time arithmetic and display text, form parsing, lists."""
