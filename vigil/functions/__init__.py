"""Column-level helpers built only from Spark SQL built-ins (JVM side, codegen)."""

from vigil.functions.time import (add_hours, epoch_micros, hour_bucket, whole_hours,
                                  whole_seconds)
from vigil.functions.text import like_to_regex, match_lexicon, line_after, number_after
from vigil.functions.numeric import (bin_fixed, bounded_ratio, first_match, logistic,
                                     sum_treating_null_as_zero, threshold_flag)
from vigil.functions.arrays import argmax, softmax_of, array_max_value

__all__ = [
    "add_hours", "epoch_micros", "hour_bucket", "whole_hours", "whole_seconds",
    "like_to_regex", "match_lexicon", "line_after", "number_after",
    "bin_fixed", "bounded_ratio", "first_match", "logistic",
    "sum_treating_null_as_zero", "threshold_flag",
    "argmax", "softmax_of", "array_max_value",
]
