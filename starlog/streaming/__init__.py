"""Structured Streaming jobs: continuous ingestion of deliveries, running
rating statistics and request scoring, all checkpointed so a restarted
stream neither loses nor repeats input."""
