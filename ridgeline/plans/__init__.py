"""End-to-end jobs: each function reads its inputs and returns a DataFrame."""
