"""Structured Streaming versions of the repair, dedup, audit and index jobs.

Every query checkpoints its progress, so a stop and restart neither loses
nor repeats a row: file sinks commit through their metadata log, and
``foreachBatch`` sinks write one folder per epoch that a replay overwrites.
"""
