"""Table readers with schema checks, and CSV sinks that re-read exactly."""
