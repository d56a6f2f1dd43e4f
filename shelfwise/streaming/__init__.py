"""Structured Streaming jobs over daily rating drops.

Each job reads a landing folder of rating files as a file stream, keeps its
progress (and any running aggregates) in a checkpoint folder, and can be run
with an ``availableNow`` trigger as a catch-up batch or continuously. A stop at
any point followed by a restart resumes from the checkpoint without losing or
repeating a file.
"""
