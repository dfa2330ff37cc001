"""End-to-end jobs, ready-made queries over a table folder, and their reference SQL."""
