"""Enrichment with user-supplied models: face analysis, speech to text, text generation.

A backend is a picklable factory returning a callable; it is created once
per partition on the executors. Rules for every call: null (or empty) input
gives null without a call; :class:`InvalidRequest` gives null; a
:class:`TransientError` is retried with backoff a bounded number of times;
anything else fails the task, so Spark retries or fails the batch.
"""
