"""Structured Streaming jobs.

Each job processes all available data and returns, or keeps running if given a trigger interval in `every` (such as
"10 minutes"). Rerunning with the same `output_dir` resumes from the checkpoint without data loss or duplicates.
"""
