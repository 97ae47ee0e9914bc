"""Structured Streaming jobs that keep stored tables up to date.

None of them uses a watermark, so late data is never dropped. Results don't depend on arrival order,
micro-batch boundaries or restarts.
"""
