"""Batch and streaming readers, all with explicit schemas."""
