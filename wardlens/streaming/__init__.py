"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Corrections arrive months late and must not be dropped, so no job uses a watermark. Each
micro-batch is computed from the state before its batch ID and written under that ID, which makes
replays after a restart idempotent.
"""
