"""Structured Streaming jobs: replay, windowed and decayed CTR, merges."""
