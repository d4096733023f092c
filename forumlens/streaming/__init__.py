"""Operators that run unchanged on streams (decoding, sliding windows, rankings) and the Structured Streaming jobs."""
