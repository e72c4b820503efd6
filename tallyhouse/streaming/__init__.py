"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive months late and must still be processed, so there is no watermark and Spark's state
store could never evict a key. The jobs persist their state in stored tables instead, and process
each micro-batch as a regular batch job. This also lets them pre-aggregate hot keys before joins
and use adaptive query execution, which Spark disables for stateful streams.
"""
