"""Declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from weighbridge.functions.names import quoted
from weighbridge.validation import require_names

BUILDING_REPLICATES = tuple(f"finalwt{r}" for r in range(1, 198))
HOUSEHOLD_REPLICATES = tuple(f"brrwt{r}" for r in range(1, 97))


@dataclass(frozen=True)
class TableSchema:
    """A table name and the SQL type of each column."""

    name: str
    columns: Mapping[str, str]
    multiline_cells: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def retyped(self, **types: str) -> TableSchema:
        return replace(self, columns={**self.columns, **types})

    def only(self, *names: str) -> TableSchema:
        """Return a schema with only the given columns, so input files may omit the others."""
        require_names(self.columns, names, f"table {self.name}")
        return replace(
            self, columns={name.lower(): self.columns[name.lower()] for name in names}
        )


BUILDINGS = TableSchema(
    "buildings",
    {
        "pubid": "bigint",
        "cendiv": "int",
        "pba": "string",
        "sqft": "double",
        "wkhrs": "double",
        **dict.fromkeys(
            ["wkhrsc", "nwker", "yrcon", "zsqft", "zwkhrs", "zwkhrsc"], "int"
        ),
        **dict.fromkeys(["finalwt", *BUILDING_REPLICATES], "double"),
    },
)

CODEBOOK = TableSchema(
    "codebook", {"var_name": "string", "format_codes": "string"}, multiline_cells=True
)

HOUSEHOLDS = TableSchema(
    "households",
    {
        "doeid": "bigint",
        "regionc": "int",
        "division": "int",
        "uatyp": "string",
        "internet": "int",
        "heathome": "int",
        **dict.fromkeys(
            ["temphome", "tempgone", "tempnite", "nweight", *HOUSEHOLD_REPLICATES],
            "double",
        ),
    },
)

HOUSEHOLD_LINES = TableSchema(
    "household_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
        "received_at": "timestamp_ntz",
    },
)

HOME_WAVES = TableSchema(
    "home_waves",
    {
        "id": "bigint",
        "survey_year": "int",
        "w": "double",
        "division": "string",
        "rurality": "string",
        "tv_n": "double",
        "tv_type": "string",
    },
)

HOME_REPLICATES = TableSchema(
    "home_replicates",
    {"id": "bigint", "survey_year": "int", "repl": "int", "w": "double"},
)

INTERNET_SUMMARY = TableSchema(
    "internet_summary",
    {
        "division": "string",
        **{
            f"p_int{group}{bound}": "double"
            for group in ("diff", "urban", "rural")
            for bound in ("", "_lwr", "_upr")
        },
    },
)

RESPONDENTS = TableSchema(
    "respondents",
    {
        "seqn": "bigint",
        **dict.fromkeys(["riagendr", "ridageyr", "dmdeduc2", "ridstatr"], "int"),
    },
)

DENTAL_EXAMS = TableSchema("dental_exams", {"seqn": "bigint", "ohddests": "int"})

TREE_READINGS = TableSchema(
    "tree_readings",
    {
        "reading_id": "bigint",
        "tree": "string",
        "age": "double",
        "circumference": "double",
        "measured_at": "timestamp_ntz",
    },
)

BATTING = TableSchema(
    "batting",
    {
        "playerid": "string",
        "yearid": "int",
        "stint": "int",
        "teamid": "string",
        "lgid": "string",
        **dict.fromkeys(["ab", "h", "hr", "sb", "hbp"], "int"),
    },
)
