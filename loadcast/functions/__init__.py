"""Column expressions: parsing, calendar, geometry and model names.

Everything here returns a ``Column`` built from Spark's built-in functions,
so it runs inside whole-stage code generation.
"""

from loadcast.functions.parsing import parse_reading_time, to_number, elapsed_micros
from loadcast.functions.names import canonical_model, model_label, is_baseline, is_known_model, model_rank

__all__ = [
    "parse_reading_time",
    "to_number",
    "elapsed_micros",
    "canonical_model",
    "model_label",
    "is_baseline",
    "is_known_model",
    "model_rank",
]
