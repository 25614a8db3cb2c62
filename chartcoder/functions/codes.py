"""Column expressions that restore the decimal point that billing exports omit from ICD-9 codes.

The decimal point distinguishes a diagnosis from a procedure with the same digits, so it is added even at the
end of a short code. Case and whitespace are preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of characters before the decimal point.
DIAGNOSIS_PREFIX_LENGTH = 3
EXTERNAL_CAUSE_PREFIX_LENGTH = 4
PROCEDURE_PREFIX_LENGTH = 2


def _insert_dot(code: Column, prefix_length: Column) -> Column:
    return F.concat(
        F.left(code, prefix_length), F.lit("."), F.substr(code, prefix_length + 1)
    )


def format_diagnosis_code(code: Column) -> Column:
    """Format a diagnosis code: ``4019`` becomes ``401.9``, and the external cause ``E8791`` becomes ``E879.1``."""
    return _insert_dot(
        code,
        F.when(code.startswith("E"), EXTERNAL_CAUSE_PREFIX_LENGTH).otherwise(
            DIAGNOSIS_PREFIX_LENGTH
        ),
    )


def format_procedure_code(code: Column) -> Column:
    """Format a procedure code: ``0040`` becomes ``00.40``."""
    return _insert_dot(code, F.lit(PROCEDURE_PREFIX_LENGTH))
