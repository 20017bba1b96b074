"""Structured Streaming jobs over arriving deliveries.

Every job reads delivered files as a stream, drops repeated deliveries with
watermarked state, and writes through ``foreachBatch`` into a batch-keyed
log: micro-batch ``b`` goes to the folder ``batch=b``, and only its last attempt
is read, so a batch replayed after a restart is not counted twice.  Progress lives in the query's checkpoint folder.
"""
