"""Streaming versions of the jobs (Structured Streaming, checkpointed)."""

__all__ = [
]
