"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job processes the available data and stops; rerun it on the same lake to process new data.
No job sets an event-time watermark, because source rows can arrive weeks late and must not be
dropped.
"""
