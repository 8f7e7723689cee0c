"""Full-load jobs that populate a warehouse's bronze, silver and gold layers from CSV extracts."""
