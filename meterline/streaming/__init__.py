"""Structured Streaming jobs: files that land in a folder are processed once each, with
progress kept in a checkpoint folder so a stopped job resumes without loss or repeats."""
