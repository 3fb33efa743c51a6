"""Structured Streaming jobs that keep stored tables up to date.

Corrections arrive months or years late and none may be dropped, so there is no watermark that could
bound a state store. State is persisted in tables instead, and each micro-batch upserts the affected rows.
"""
