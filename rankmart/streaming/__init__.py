"""Structured Streaming jobs over landing folders.

Every job declares its input schema, keeps its progress (and state) in a checkpoint folder, and
runs with ``availableNow`` by default: it consumes everything that has landed and stops, so a
scheduled run and a restart after a failure both resume from the checkpoint without losing or
repeating input. Pass ``trigger={"processingTime": "1 minute"}`` to run continuously instead.
"""
