"""Distributed building blocks: numbering, skew-aware lookups, checks and sinks."""
