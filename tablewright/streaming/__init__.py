"""Structured Streaming jobs that incrementally update output tables as files arrive.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. They track processed ids in
partitioned tables instead, and each batch reads only the affected partitions. Spark's state store holds only state
that does not grow over time: the latest sample of each series.
"""
