"""Streaming jobs that update tables incrementally. Each call processes the available input and then returns."""
