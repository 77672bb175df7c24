"""Structured Streaming implementations of the load jobs.

Each function returns a configured `DataStreamWriter`: start it with any trigger, or pass it to `runtime.drain`. A job
must be the only writer of its tables, so give the streams a separate lake root. No job uses a watermark, because late
data must still be processed; state is kept in the state store or in lake tables.
"""
