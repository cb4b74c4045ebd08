"""Readers and writers at the edges of the jobs: the event topic and the entity tables."""
