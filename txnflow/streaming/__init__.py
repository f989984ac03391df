"""Structured Streaming jobs over the transfer topic.

Each job takes a streaming DataFrame of topic records (from Kafka or a
consumer-dump folder), keeps its state in a checkpoint folder and writes to
a fault-tolerant sink, so a restarted query neither loses nor repeats rows.
"""
