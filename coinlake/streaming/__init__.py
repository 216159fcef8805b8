"""Structured Streaming jobs over landing folders, restartable from their checkpoints."""
