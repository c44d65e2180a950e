"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_...`` function takes any streaming DataFrame and an output folder, and returns a ``StreamJob``.
When restarted on the same folder, a job resumes without losing or duplicating rows. The ``stream_...``
functions run a job over an input table as a backfill.

The jobs in ``event_time`` bound their state with a watermark. All other jobs accept arbitrarily late data.
"""
