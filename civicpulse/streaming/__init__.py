"""Structured Streaming jobs that keep posts, scores, predictions and counts current."""
