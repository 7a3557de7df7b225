"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` unless they say otherwise. Spark partitions and
shuffles all work; inside a task, NumPy and Arrow process slices of bounded size. Bytes of a text
that are not valid UTF-8 are read as U+FFFD.
"""
