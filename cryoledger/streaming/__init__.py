"""Structured Streaming jobs over arriving blood-draw exports."""
