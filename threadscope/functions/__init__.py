"""Column expressions shared by every job: UTC time parts, number parsing, post kind
and weight, and the keyword rule."""
