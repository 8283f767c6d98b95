"""End-to-end jobs. Each job reads its input tables from a folder and returns a DataFrame."""
