"""Structured Streaming jobs: file or topic sources, micro-batch operators with durable state."""
