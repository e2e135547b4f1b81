"""Batch and streaming air-quality analytics for the stations of a transit network."""

__version__ = "0.1.0"
