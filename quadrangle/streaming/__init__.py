"""Structured Streaming jobs that incrementally update tables and reports from staged rows.

Each ``start_...`` function starts a query on a stream of staged rows. None uses a watermark,
because rows can arrive weeks late and must still be processed. State is stored in warehouse tables
that record their last committed batch, so results do not depend on arrival order, batch boundaries
or restarts.
"""
