"""Structured Streaming jobs over the trade feed, download pages and candle loads."""
