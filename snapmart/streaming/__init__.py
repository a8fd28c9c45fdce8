"""Structured Streaming jobs: file-arrival ingest, streamed staging, running
review counts and calendar-fact updates as files arrive."""
