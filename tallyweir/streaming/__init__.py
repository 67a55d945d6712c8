"""Structured Streaming jobs and the runner that starts, monitors and stops them."""
