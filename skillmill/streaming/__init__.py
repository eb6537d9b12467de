"""Streaming jobs that update their results incrementally as files arrive.

Captures can arrive arbitrarily late, so no job sets a watermark or drops late rows. Results are
independent of arrival order and micro-batch boundaries.
"""
