"""Readers and writers for the landed lake, the event topic and published marts."""
