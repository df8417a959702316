"""Readers and writers: declared-schema tables, topic/socket/file streams, replay, and sinks."""
