"""Structured Streaming: sources, sinks and the pipeline runner."""
