"""Structured Streaming versions of the periodic collectors.

Each operator takes a streaming DataFrame and returns a streaming DataFrame;
``fleetlens.streaming.runner`` starts queries with a checkpoint under the
shared checkpoint folder and an idempotent sink, so a restart resumes
without loss or repeats. On in-order input each equals its batch twin.
"""
