"""Structured Streaming jobs.

Each job reads a table's Parquet files as they arrive, incrementally updates a result under ``output_dir``,
and returns that result. Rerunning with the same directory resumes from the last checkpoint.
"""

from weighbridge.streaming.batting import stream_twenty_twenty
from weighbridge.streaming.estimates import stream_building_use, stream_tv_count_errors
from weighbridge.streaming.exams import stream_exam_completion
from weighbridge.streaming.households import IngestLog, stream_household_ingest
from weighbridge.streaming.runner import Pace
from weighbridge.streaming.trees import stream_tree_latest, stream_tree_monthly

__all__ = [
    "IngestLog",
    "Pace",
    "stream_building_use",
    "stream_exam_completion",
    "stream_household_ingest",
    "stream_tree_latest",
    "stream_tree_monthly",
    "stream_tv_count_errors",
    "stream_twenty_twenty",
]
