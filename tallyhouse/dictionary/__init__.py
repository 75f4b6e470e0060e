"""Data dictionary tools for exporting, comparing and summarizing catalog column metadata."""
