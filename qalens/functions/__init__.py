"""Column expressions. All run inside the JVM except the LCS term of the similarity score."""

from qalens.functions.batch import derive_batch_columns, parse_batch_date
from qalens.functions.rates import pct
from qalens.functions.text import soft_text, strict_key, strip_white, trimmed_or_empty

__all__ = [
    "derive_batch_columns",
    "parse_batch_date",
    "pct",
    "soft_text",
    "strict_key",
    "strip_white",
    "trimmed_or_empty",
]
