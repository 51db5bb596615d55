"""Tables updated incrementally by Structured Streaming as files arrive.

Events can arrive months late and must still be counted, so there are no watermarks. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
