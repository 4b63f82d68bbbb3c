"""Parse raw delivery lines into bronze rows and rejected lines.

A *validated* line is a non-blank line with a rejection ``reason``, which is null if it is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, left, min_by, size, when

from sensorlake.functions import tokens
from sensorlake.operators.joins import join_lookup
from sensorlake.operators.numbering import add_row_numbers_by_block

_FILE_SPLIT_COLUMNS = ["file_path", "split_start"]


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(tokens.has_tokens(col("line_text")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number ``read_delivery_files`` lines from 1 as ``delivery_id, line_no, line_text``."""
    numbered = add_row_numbers_by_block(
        lines, ["delivery_id"], _FILE_SPLIT_COLUMNS, "line_no"
    )
    return numbered.select(
        "delivery_id", (col("line_no") + 1).alias("line_no"), "line_text"
    )


def validate_sensor_files(lines: DataFrame) -> DataFrame:
    """Number and validate the sensor file lines returned by ``read_delivery_files``.

    ``row_no`` is a zero-based index over a delivery's non-blank lines. Rejected lines are numbered
    too, so that subsequent units stay aligned with their labels.
    """
    first_values = {"width": size(tokens.tokens(col("line_text")))}
    numbered = add_row_numbers_by_block(
        drop_blank_lines(lines),
        ["delivery_id"],
        _FILE_SPLIT_COLUMNS,
        "row_no",
        first_values,
    )
    return _with_sensor_rejection_reason(numbered)


def validate_sensor_lines(lines: DataFrame) -> DataFrame:
    """Validate sensor lines from a table in which ``line_no`` defines their order."""
    lines = drop_blank_lines(lines)
    n_tokens = size(tokens.tokens(col("line_text")))
    widths = lines.groupBy("delivery_id").agg(
        min_by(n_tokens, "line_no").alias("width")
    )
    return _with_sensor_rejection_reason(join_lookup(lines, widths, ["delivery_id"]))


def validate_label_files(lines: DataFrame) -> DataFrame:
    """Number and validate the label file lines returned by ``read_delivery_files``."""
    numbered = add_row_numbers_by_block(
        drop_blank_lines(lines), ["delivery_id"], _FILE_SPLIT_COLUMNS, "row_no"
    )
    return validate_label_lines(numbered)


def validate_label_lines(lines: DataFrame) -> DataFrame:
    is_malformed = ~tokens.is_label_line(col("line_text"))
    return drop_blank_lines(lines).withColumn(
        "reason", when(is_malformed, "bad_label_line")
    )


def sensor_value_columns() -> dict[str, Column]:
    """Return the parsed readings of an accepted sensor line, sized to its file's first line."""
    return {"readings": tokens.parse_readings(col("tokens"), col("width"))}


def label_value_columns() -> dict[str, Column]:
    """Return the parsed columns of an accepted label line. Timestamps stay strings until silver."""
    line = col("line_text")
    return {"label": tokens.parse_label(line), "ts_text": tokens.parse_time_text(line)}


def sensor_error_columns() -> dict[str, Column]:
    """Return the reason, first invalid token and raw text of a rejected sensor line."""
    line = col("line_text")
    offset = tokens.bad_token_offset(line)
    position = when(offset > 0, size(tokens.tokens(left(line, offset - 1))))
    bad_token_cols = {"bad_token": get("tokens", position), "bad_position": position}
    return {"reason": col("reason"), **bad_token_cols, "line_text": line}


def label_error_columns() -> dict[str, Column]:
    """Return the reason and raw text of a rejected label line."""
    return {"reason": col("reason"), "line_text": col("line_text")}


def get_accepted_sensor_rows(validated: DataFrame) -> DataFrame:
    return _select_accepted(validated, sensor_value_columns())


def get_accepted_label_rows(validated: DataFrame) -> DataFrame:
    return _select_accepted(validated, label_value_columns())


def get_rejected_sensor_lines(validated: DataFrame, *position_cols: str) -> DataFrame:
    return _select_rejected(validated, position_cols, sensor_error_columns())


def get_rejected_label_lines(validated: DataFrame, *position_cols: str) -> DataFrame:
    return _select_rejected(validated, position_cols, label_error_columns())


def _select_accepted(validated: DataFrame, value_cols: dict[str, Column]) -> DataFrame:
    accepted = validated.where(col("reason").isNull())
    return accepted.withColumns(value_cols).select("delivery_id", "row_no", *value_cols)


def _select_rejected(
    validated: DataFrame, position_cols: tuple[str, ...], error_cols: dict[str, Column]
) -> DataFrame:
    rejected = validated.where(col("reason").isNotNull())
    return rejected.withColumns(error_cols).select(
        "delivery_id", *position_cols, *error_cols
    )


def _with_sensor_rejection_reason(lines: DataFrame) -> DataFrame:
    line = col("line_text")
    is_too_wide = size("tokens") > col("width")
    has_bad_token = ~tokens.is_sensor_line(line)
    reason = when(is_too_wide, "too_wide").when(has_bad_token, "bad_token")
    return lines.withColumn("tokens", tokens.tokens(line)).withColumn("reason", reason)
