"""Structured Streaming jobs: sources read as streams, the operators of
:mod:`flowtally.operators`, and sinks that survive restarts through checkpoints."""
