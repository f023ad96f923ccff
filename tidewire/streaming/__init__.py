"""Structured Streaming forms of the stateful stages and the main job."""
