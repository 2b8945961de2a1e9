"""Structured Streaming jobs that incrementally maintain stored tables.

Facts can arrive a year late and must still be counted, so no job sets a watermark. Job state is
persisted on shared storage, and results do not depend on arrival order, micro-batch boundaries
or restarts.
"""
