"""Streaming for ride topics: publishing, decoding, event-time windows and jobs that incrementally update tables."""
