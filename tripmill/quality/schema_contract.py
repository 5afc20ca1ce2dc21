"""Enforce schema contracts to prevent accidental changes to a table's column names and types."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripmill.functions.names import quoted


class ContractViolation(NamedTuple):
    """A schema mismatch in one column. `problem` is 'missing', 'unexpected' or 'wrong_type'."""

    column: str
    problem: str


class SchemaContractError(Exception):
    """Raised by `enforce_contract` on a schema mismatch; `breaches` lists every violation."""

    def __init__(self, violations: list[ContractViolation]) -> None:
        super().__init__(
            ", ".join(
                f"{violation.column}: {violation.problem}" for violation in violations
            )
        )
        self.breaches = violations


def find_contract_violations(
    actual_schema: StructType, expected_schema: StructType
) -> list[ContractViolation]:
    """Compare column names (case-insensitively) and types, ignoring column order and nullability."""
    unmatched_fields = {field.name.lower(): field for field in expected_schema}
    violations = []
    for field in actual_schema:
        expected_field = unmatched_fields.pop(field.name.lower(), None)
        if expected_field is None:
            violations.append(ContractViolation(field.name, "unexpected"))
        elif expected_field.dataType.simpleString() != field.dataType.simpleString():
            violations.append(ContractViolation(field.name, "wrong_type"))
    return [
        ContractViolation(field.name, "missing") for field in unmatched_fields.values()
    ] + violations


def enforce_contract(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Return `df` with its columns in `schema_ddl` order, or raise `SchemaContractError` without reading any data."""
    expected_schema = StructType.fromDDL(schema_ddl)
    violations = find_contract_violations(df.schema, expected_schema)
    if violations:
        raise SchemaContractError(violations)
    return df.select(*map(quoted, expected_schema.names))
