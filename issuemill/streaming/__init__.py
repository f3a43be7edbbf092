"""Structured Streaming jobs that incrementally update tables as rows arrive.

Full extracts repeatedly redeliver years-old records, so no job sets a watermark. Late data is never dropped, and
results are independent of arrival order and micro-batch size.
"""
