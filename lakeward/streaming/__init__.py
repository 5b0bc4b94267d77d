"""Structured Streaming jobs: topic archiving, file arrivals and message consumption."""
