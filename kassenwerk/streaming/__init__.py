"""Continuous landing of export files with Structured Streaming."""

__all__ = []
