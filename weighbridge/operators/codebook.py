"""Code-to-label mappings, parsed from a codebook whose cells contain lines like ``'02' = Desk work``."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted
from weighbridge.functions.parsing import parse_strict_number
from weighbridge.functions.text import label
from weighbridge.operators.joins import lookup_join

# Maximum number of levels to inline in the query as literals; longer code lists use a lookup join.
MAX_INLINE_LEVELS = 256


def parse_levels(codebook: DataFrame) -> DataFrame:
    """Parse each ``format_codes`` line containing `` = `` into ``var_name``, ``line_no``, ``code`` and ``label``.

    Lines are split on the first `` = `` and single quotes are removed. Codes that are not plain
    numbers become null. Duplicate codes are preserved.
    """
    parts = F.split(F.col("line"), " = ", 2)
    code_text, label_text = (F.translate(parts[i], "'", "") for i in (0, 1))
    return (
        codebook.select(
            "var_name",
            F.posexplode(F.split("format_codes", "\r\n")).alias("place", "line"),
        )
        .filter("contains(line, ' = ')")
        .select(
            "var_name",
            F.expr("place + 1 AS line_no"),
            parse_strict_number(F.trim(code_text), "double").alias("code"),
            label_text.alias("label"),
        )
    )


def _get_column_levels(codebook: DataFrame, columns: Sequence[str]) -> DataFrame:
    filtered_codebook = codebook.filter(
        F.col("var_name").isin([name.upper() for name in columns])
    )
    return parse_levels(filtered_codebook).filter("code IS NOT NULL")


class Labels:
    """Value labels for a set of coded columns. Duplicate codes use the first label listed."""

    def __init__(self, codebook: DataFrame, columns: Sequence[str]):
        self._levels = _get_column_levels(codebook, columns)
        self._inline: dict[str, dict[float, str]] | None = None
        level_rows = self._levels.take(MAX_INLINE_LEVELS + 1)
        if len(level_rows) <= MAX_INLINE_LEVELS:
            self._inline = {name.upper(): {} for name in columns}
            for level in sorted(level_rows, key=lambda level: level.line_no):
                self._inline[level.var_name].setdefault(level.code, level.label)

    def apply(self, df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
        """Add a label column per ``column_mapping`` entry (coded column to output name). Unknown codes map to null."""
        if self._inline is not None:
            return df.withColumns(
                {
                    output_name: label(
                        F.col(name).cast("double"), self._inline[name.upper()]
                    )
                    for name, output_name in column_mapping.items()
                }
            )
        for name, output_name in column_mapping.items():
            with_join_key = df.withColumn("_code", F.col(name).cast("double"))
            df = lookup_join(
                with_join_key,
                self._first_labels(name).toDF("_code", output_name),
                ["_code"],
            ).drop("_code")
        return df

    def headings(
        self, column: str, codes: Sequence[int], taken: Sequence[str] = ()
    ) -> list[str]:
        """Return the labels of ``codes`` as column headings, appending the code if a label is missing or ambiguous."""
        if self._inline is not None:
            labels_by_code = self._inline[column.upper()]
        else:
            labels_by_code = dict(
                self._first_labels(column)
                .filter(F.col("code").isin(list(codes)))
                .collect()
            )
        names = [labels_by_code.get(code) or column for code in codes]
        name_counts = Counter(name.lower() for name in [column, *taken, *names])
        return [
            name if name_counts[name.lower()] == 1 else f"{name} ({code})"
            for code, name in zip(codes, names)
        ]

    def _first_labels(self, column: str) -> DataFrame:
        levels = self._levels.filter(F.col("var_name") == column.upper())
        return levels.groupBy("code").agg(F.min_by("label", "line_no").alias("label"))


def find_unknown_codes(
    df: DataFrame, codebook: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``var_name``, ``raw_value`` and ``n`` for each value with no codebook label, including null."""
    value_counts = (
        df.selectExpr(
            *(f"string({quoted(name)}) AS {quoted(name.upper())}" for name in columns)
        )
        .unpivot([], None, "var_name", "raw_value")
        .groupBy("var_name", "raw_value")
        .agg(F.count("*").alias("n"))
        .withColumn("code", F.expr("double(try_cast(trim(raw_value) AS bigint))"))
    )
    return value_counts.join(
        _get_column_levels(codebook, columns), ["var_name", "code"], "left_anti"
    ).drop("code")
