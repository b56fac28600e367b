"""Streaming jobs.

Each job processes the files added to ``source`` since its last run against the same ``output``, and returns
the table it maintains. No job uses a watermark, so late-arriving sales are always counted.
"""
