"""Readers and writers for the web API, landed responses, CSV files, exports and stored tables."""
