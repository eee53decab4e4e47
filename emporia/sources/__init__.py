"""Readers: message feeds (batch and stream), rule feeds, the code dictionary
and demo text feeds."""
