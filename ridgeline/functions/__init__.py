"""Column functions: geodesic distance, text cleaning, JSON and date keys."""
