"""Column contracts: the names and types that a table promises its readers.

Names match whatever their case or order, and nullability is ignored. Types must be equal, down to
a decimal's precision and scale. Only the schema is looked at, so no job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.schema import Schema


class ContractError(ValueError):
    """A table's columns differ from its contract. `breaches` maps each such column to a verdict."""

    def __init__(self, breaches: dict[str, str]):
        listed = ", ".join(
            f"{column} is {verdict}" for column, verdict in breaches.items()
        )
        super().__init__(f"Columns differ from the contract: {listed}")
        self.breaches = breaches


def compare_to_contract(df: DataFrame, contract: Schema) -> dict[str, str]:
    """'ok', 'missing', 'extra' or 'mistyped' for each column of either side, by lower-case name."""
    found = {name.lower(): data_type for name, data_type in df.dtypes}
    promised = {name.lower(): data_type for name, data_type in contract.items()}
    return {
        name: _column_status(promised.get(name), found.get(name))
        for name in promised | found
    }


def enforce_contract(df: DataFrame, contract: Schema) -> DataFrame:
    """`df` with the contract's column order and spelling, or `ContractError`."""
    if df.dtypes == list(contract.items()):
        return df
    verdicts = compare_to_contract(df, contract)
    breaches = {name: verdict for name, verdict in verdicts.items() if verdict != "ok"}
    if breaches:
        raise ContractError(breaches)
    spelled = {name.lower(): name for name in df.columns}
    return df.select(*[spelled[name.lower()] for name in contract]).toDF(*contract)


def _column_status(promised: str | None, found: str | None) -> str:
    if found is None:
        return "missing"
    if promised is None:
        return "extra"
    return "ok" if found == promised else "mistyped"
