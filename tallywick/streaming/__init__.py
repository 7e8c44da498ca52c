"""Structured Streaming jobs.

Each job stores its checkpoint and tables under its output folder, so rerunning it with the same output
resumes where it stopped. No job uses a watermark: late data updates previously published results.
"""
