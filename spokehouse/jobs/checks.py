"""Data quality checks configured per table and column in a TOML file, such as the bundled `checks.toml`."""

import tomllib
from collections.abc import Iterable, Mapping
from datetime import datetime
from importlib.resources import files
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.operators.quality import CHECKED_TYPES, count_failures, run_check
from spokehouse.operators.relational import union_batches
from spokehouse.sources.catalog import Warehouse
from spokehouse.sources.tables import no_rows


class Declaration(NamedTuple):
    """A data quality check on one column of a staging view or mart."""

    table: str
    column: str
    check: str

    def validate(self, relations: Mapping[str, DataFrame]) -> None:
        """Raise `ValueError` if the table, column or check is unknown, or the column type is unsupported."""
        if self.table not in relations:
            raise ValueError(
                f"Unknown table {self.table!r}; expected one of {sorted(relations)}."
            )
        schema = relations[self.table].schema
        if self.column not in schema.names:
            raise ValueError(
                f"Unknown column {self.column!r}; {self.table} has {schema.names}."
            )
        if self.check not in CHECKED_TYPES:
            raise ValueError(
                f"Unknown check {self.check!r}; expected one of {sorted(CHECKED_TYPES)}."
            )
        if not isinstance(schema[self.column].dataType, CHECKED_TYPES[self.check]):
            raise ValueError(
                f"The check {self.check} does not apply to the type of {self.table}.{self.column}."
            )

    def failures(
        self, relations: Mapping[str, DataFrame], as_of: datetime
    ) -> DataFrame:
        """Return the rows that fail the check, or the duplicate values for a `unique` check."""
        self.validate(relations)
        return run_check(relations[self.table], self.column, self.check, as_of)


def read_check_specs(path: str | None = None) -> list[Declaration]:
    """Read check specs from the local TOML file `path`, defaulting to the bundled `checks.toml`."""
    config = tomllib.loads(
        (Path(path) if path else files("spokehouse") / "checks.toml").read_text(
            encoding="utf-8"
        )
    )
    return [
        Declaration(table, column, check)
        for table, checks_by_column in config.items()
        for column, checks in checks_by_column.items()
        for check in checks
    ]


def write_check_report(
    warehouse: Warehouse,
    relations: Mapping[str, DataFrame],
    check_specs: Iterable[Declaration],
    as_of: datetime,
) -> None:
    """Run each distinct check and overwrite the report. All specs are validated before any check runs."""
    checks_by_table = {}
    for spec in sorted(set(check_specs)):
        spec.validate(relations)
        checks_by_table.setdefault(spec.table, []).append((spec.check, spec.column))
    report_dfs = (
        count_failures(relations[table], checks, as_of).withColumn(
            "table_name", F.lit(table)
        )
        for table, checks in checks_by_table.items()
    )
    warehouse.check_report.overwrite(
        union_batches(no_rows(warehouse.spark, schemas.CHECK_REPORT), *report_dfs)
    )
