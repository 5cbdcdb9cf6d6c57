"""Readers and writers for CSV inputs, delivered files, data folders and stored results."""
