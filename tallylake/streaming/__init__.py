"""Incremental loads with Structured Streaming.

No watermark is used, because corrections can arrive months late and must still be applied. State
is persisted in tables, and every write is keyed by batch id, so replays are idempotent.
"""
