"""Structured Streaming jobs over the lender's tables.

Each job reads a table as a file stream and writes its outputs and checkpoint to ``output_dir``.
By default it processes all available files and returns the stored result. A rerun with the same
directory resumes from the checkpoint without losing or duplicating rows. Late data is always
accepted, so there are no watermarks, and state is stored on disk rather than on the heap.
"""
