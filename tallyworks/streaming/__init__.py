"""Structured Streaming jobs over incoming access-log lines.

Incoming lines arrive as files in a folder (one row per line: ``log_day``,
``file_name``, ``line_no``, ``arrived_at``, ``line``), in order of arrival. The
jobs keep their progress in a checkpoint folder, so a stopped job resumes where
it left off, and a re-delivered line (same file and line number) is counted or
landed once.
"""
