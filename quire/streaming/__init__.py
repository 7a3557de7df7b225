"""Structured Streaming jobs for inputs that arrive incrementally.

Each job stores its checkpoint and output in one folder. When restarted on that folder, it resumes
without data loss or duplicates. No job uses a watermark, because rows can arrive months late and
must never be dropped.
"""
