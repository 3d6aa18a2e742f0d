"""Operators: parsing, integrity checks, consistent loads, summaries, intervals, graphs, sketches, models."""
