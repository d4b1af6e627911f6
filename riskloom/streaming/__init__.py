"""Structured Streaming jobs that resume from checkpoints without losing or duplicating rows.

The ``start_*`` functions accept a streaming DataFrame from any source. With a trigger ``interval``
they keep running; without one they process the available data and stop, which suits scheduled runs.
``backfill`` replays stored tables through them.
"""
