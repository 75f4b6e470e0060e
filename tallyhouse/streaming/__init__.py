"""Structured Streaming jobs that keep output tables up to date and can be stopped and resumed at any point."""
