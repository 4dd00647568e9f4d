"""Column-level functions: built-in Spark expressions only, so they stay in
whole-stage code generation and work on batch and streaming frames alike."""

from tidemark.functions.conditional import case_when, gap_for_patient
from tidemark.functions.durations import to_micros
from tidemark.functions.records import format_json, make_struct, parse_json, to_text
from tidemark.functions.times import parse_admission_time, parse_device_time, parse_event_time
from tidemark.functions.tokens import split_words

__all__ = [
    "case_when",
    "format_json",
    "gap_for_patient",
    "make_struct",
    "parse_admission_time",
    "parse_device_time",
    "parse_event_time",
    "parse_json",
    "split_words",
    "to_micros",
    "to_text",
]
