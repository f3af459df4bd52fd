"""Structured Streaming treatment of decision records."""
