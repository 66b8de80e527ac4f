"""Readers and writers for data folders, uploads, matrices, GraphML and stored tables."""
