"""Structured Streaming: annual corridor costs maintained from a stream of
price quotes."""
