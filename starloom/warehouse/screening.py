"""Validate source records and route them to a fact table or to quarantine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Validation outcomes.
ACCEPTED = "accepted"
REJECTED = "rejected"

# Rejection reasons.
NO_HEADER = "no_header"
BAD_DATE = "bad_date"
NO_RATE = "no_rate"
NO_PARTY = "no_party"
NO_PRODUCT = "no_product"
BAD_AMOUNT = "bad_amount"

# Quarantine table columns, selected from the output of ``RowValidation.labelled``.
REJECT_COLUMNS = ("reject.*",)


@dataclass(frozen=True)
class RowValidation:
    """Candidate rows for a fact table and their validation rules.

    ``rules`` maps each rejection reason to a SQL predicate that valid rows satisfy; the first
    failing rule determines the reason. The fact and quarantine tables use the same rules, so
    every record is in exactly one of them. ``columns`` lists the fact table's columns, and
    ``source_values`` lists the columns retained for rejected records.
    """

    name: str
    candidates: DataFrame
    rules: Mapping[str, str]
    columns: Sequence[str]
    record_id: str
    source_values: Sequence[str]

    @property
    def _reason(self) -> str:
        """SQL expression for a row's first failing rule, or null if all rules pass."""
        cases = [
            f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
            for name, rule in self.rules.items()
        ]
        return f"CASE {' '.join(cases)} END"

    @property
    def _reject_columns(self) -> list[str]:
        return [
            f"'{self.name}' AS fact",
            f"{self.record_id} AS record_id",
            (
                "product_id"
                if "product_id" in self.columns
                else "bigint(NULL) AS product_id"
            ),
            "reason",
            f"to_json(struct({', '.join(self.source_values)})) AS source_values",
        ]

    def accepted(self) -> DataFrame:
        """Return the fact rows that pass all rules.

        The filter is a single expression because Catalyst could split a conjunction and rewrite
        the lookups as inner joins. Keeping left joins ensures the fact side is never broadcast.
        """
        return self.candidates.where(f"{self._reason} IS NULL").selectExpr(
            *self.columns
        )

    def labelled(self) -> DataFrame:
        """Return all candidates with an ``outcome`` and, for rejected rows, a ``reject`` struct.

        Writing the result partitioned by outcome stores fact and quarantine rows in one pass.
        """
        return self.candidates.selectExpr("*", f"{self._reason} AS reason").selectExpr(
            *self.columns,
            f"if(reason IS NULL, '{ACCEPTED}', '{REJECTED}') AS outcome",
            f"if(reason IS NULL, NULL, struct({', '.join(self._reject_columns)})) AS reject",
        )

    def rejected(self) -> DataFrame:
        """Return the rejected records with their rejection reasons and source values."""
        with_reason = self.candidates.selectExpr("*", f"{self._reason} AS reason")
        return with_reason.where("reason IS NOT NULL").selectExpr(*self._reject_columns)
