"""End-to-end jobs: each reads a tables folder (or files) and returns a DataFrame."""
