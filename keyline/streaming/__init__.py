"""Structured Streaming forms of the jobs: file-stream sources, keyed state, sinks.

Counting runs as a built-in streaming aggregation (combined on the map side);
the other stateful steps run in ``transformWithState`` processors
keyed by the state key, so Spark shuffles each key's records to one task,
checkpoints the state in the state store (RocksDB) and restores it after a
restart. Python
workers import this package, so ship it with ``--py-files`` on a cluster.
"""
