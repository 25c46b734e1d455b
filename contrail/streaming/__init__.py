"""Structured Streaming versions of the jobs: features, counts, dedupe, pairs, quarantine, upserts."""
