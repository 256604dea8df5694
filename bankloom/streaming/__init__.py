"""Structured Streaming versions of the batch transformations.

No query sets a watermark, because records can arrive months late and none may be dropped. Every
sink is idempotent, so results do not depend on batch size, arrival order or restarts.
"""
