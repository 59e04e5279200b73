"""Structured Streaming jobs.  Every job reads a replayable file stream, keeps its offsets and
state in a checkpoint folder, and writes through an exactly-once or batch-id-keyed sink, so a
restart from the same checkpoint neither loses nor repeats records."""
