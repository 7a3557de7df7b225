"""Spark jobs that turn a PICA+ library catalogue into digitisation work lists."""

__version__ = "0.3.0"
