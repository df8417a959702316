"""Reusable DataFrame operators: watermarks, windows, sessions, rankings, positions and sketches."""
