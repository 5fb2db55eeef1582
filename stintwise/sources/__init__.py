"""Table sources and sinks: declared-schema scans, lap ingest, schedule resolution."""
