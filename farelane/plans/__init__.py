"""End-to-end jobs that read landed tables, run the operators and publish results."""
