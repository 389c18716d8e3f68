"""Readers for the captured frame log, the topic log and reference tables."""
