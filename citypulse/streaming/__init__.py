"""Structured Streaming versions of the incremental jobs: poll ingest, usage
facts, route performance and weather facts."""
