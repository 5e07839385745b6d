"""Extract metadata from raw log file paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw logs are stored at any depth under <root>/Logs/v1/20YY/MM/.
RAW_LOG_FOLDER = "Logs/v1"
YEAR_PATTERN = "[0-9]{2}"
MONTH_PATTERN = "0[1-9]|1[0-2]"

_CENTURY_FOLDER = f"{RAW_LOG_FOLDER}/20"


def is_hidden(path: Column) -> Column:
    """Check whether a path component starts with ``_`` or ``.``, as incomplete uploads do."""
    return path.contains("/_") | path.contains("/.")


def is_month_file(path: Column) -> Column:
    """Check whether a path is a non-hidden file at any depth under a month directory."""
    return path.rlike(
        f"^{_CENTURY_FOLDER}{YEAR_PATTERN}/(?:{MONTH_PATTERN})/"
    ) & ~is_hidden(path)


def extract_log_month(path: Column) -> Column:
    """Extract ``YYMM`` from the path of a file under a month directory."""
    return F.replace(
        F.substring(path, len(_CENTURY_FOLDER) + 1, len("YY/MM")), F.lit("/")
    )


def filter_month_lines(lines: DataFrame) -> DataFrame:
    """Keep lines from non-hidden files under a month directory and add ``log_month``."""
    path = F.col("file_path")
    return lines.filter(is_month_file(path)).withColumn(
        "log_month", extract_log_month(path)
    )


def is_late() -> Column:
    """Check whether a file's ``delivered_at`` is after the end of its ``log_month``."""
    month_start = (
        "make_date(2000 + int(left(log_month, 2)), int(right(log_month, 2)), 1)"
    )
    return F.expr(
        f"delivered_at >= CAST(add_months({month_start}, 1) AS TIMESTAMP_NTZ)"
    )
