"""Streaming jobs that update tables incrementally as input files arrive.

Each job checkpoints its progress in its `output` directory. Rerun with the same `output` to resume.
"""
