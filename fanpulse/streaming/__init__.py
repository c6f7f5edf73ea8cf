"""Structured Streaming jobs over landed capture files and the status feed.

The same column operators as in batch are applied to ``readStream`` inputs with declared schemas;
every query has a fixed checkpoint folder, so a restart resumes offsets and state.
"""
