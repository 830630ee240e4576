"""Structured Streaming jobs that keep a lake's tables up to date.

Each job stores its checkpoint in the lake, and batches are idempotent, so they are safe to replay. No job
uses a watermark, because permits and reports can arrive more than a year late and must still be included.
"""
