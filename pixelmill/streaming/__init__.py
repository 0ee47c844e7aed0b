"""Structured Streaming jobs for incoming files, images, scores and logs.

Each job stores its tables and checkpoint under one ``output_dir``. When restarted with the same
directory, it resumes from the checkpoint without losing or duplicating rows. Late data is always
processed, so no job sets a watermark.
"""
