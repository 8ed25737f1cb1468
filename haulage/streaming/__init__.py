"""Structured Streaming jobs: landing folders ingested file by file, and running state over
notification and line feeds, all restartable from a checkpoint."""
