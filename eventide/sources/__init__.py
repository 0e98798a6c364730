"""Readers and writers: landing tables, Kafka envelopes, dictionary polls, hourly archives."""
