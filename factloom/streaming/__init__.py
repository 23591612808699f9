"""Structured Streaming jobs: landing tables read as streams, one micro-batch per landing file."""
