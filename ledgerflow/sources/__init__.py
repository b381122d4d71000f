"""Readers and writers: stored tables, uploaded CSV bytes, JSON request bodies, exports."""
