"""Structured Streaming jobs: windowed and running counts, de-duplication,
snapshots, heavy hitters and report refresh."""
