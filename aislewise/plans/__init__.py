"""End-to-end jobs. Each reads its input paths, runs one processing step and writes the results."""
