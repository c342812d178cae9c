"""Sinks that write DataFrames to tables, JSON and xlsx files, and remote stores."""
