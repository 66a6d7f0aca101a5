"""The detail layer: typed, keyed tables built from landed extract lines.

:class:`Ledger` reads the six landed extracts of one input folder and exposes,
lazily, each stage of the load: raw lines, cleaned lines with rejection
reasons, accepted lines and the merged detail table. Nothing is computed until
an action runs, so a query that needs one day of postings reads only that day
(the date filter passes through the merge aggregate to the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.operators.merge import merge_lines
from ledgerbook.operators.validate import accepted, checked_landed, clean_lines, rejected
from ledgerbook.schemas import EXTRACTS, TableSpec
from ledgerbook.sources.landing import read_landed


class Ledger:
    """Detail tables of one input folder of landed extracts."""

    def __init__(self, spark: SparkSession, input_dir: str, detail_overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.input_dir = input_dir
        self._overrides = dict(detail_overrides or {})

    def spec(self, table: str) -> TableSpec:
        return EXTRACTS[table]

    def lines(self, table: str) -> DataFrame:
        return read_landed(self.spark, self.input_dir, table)

    def cleaned(self, table: str) -> DataFrame:
        return clean_lines(self.lines(table), self.spec(table))

    def checked(self, table: str) -> DataFrame:
        """Cleaned lines with their text."""
        return checked_landed(self.lines(table), self.spec(table))

    def accepted_lines(self, table: str) -> DataFrame:
        return accepted(self.cleaned(table))

    def rejected_lines(self, table: str) -> DataFrame:
        return rejected(self.cleaned(table), table)

    def merged(self, table: str) -> DataFrame:
        """Detail rows with the line orders they came from (``_first``, ``_last``)."""
        if table in self._overrides:
            return self._overrides[table]
        return merge_lines(self.accepted_lines(table), self.spec(table))

    def detail(self, table: str) -> DataFrame:
        """The detail table with its declared columns only."""
        return self.merged(table).select(*self.spec(table).column_names)

    # Short names for the six detail tables.
    @property
    def postings(self) -> DataFrame:
        return self.detail("ft_posting_f")

    @property
    def balances(self) -> DataFrame:
        return self.detail("ft_balance_f")

    @property
    def accounts(self) -> DataFrame:
        return self.detail("md_account_d")

    @property
    def currencies(self) -> DataFrame:
        return self.detail("md_currency_d")

    @property
    def rates(self) -> DataFrame:
        return self.detail("md_exchange_rate_d")

    @property
    def chart(self) -> DataFrame:
        return self.detail("md_ledger_account_s")

    def with_details(self, details: dict[str, DataFrame]) -> "Ledger":
        """A ledger whose named detail tables come from elsewhere (for example
        tables already written to the warehouse)."""
        merged = dict(self._overrides)
        merged.update(details)
        return Ledger(self.spark, self.input_dir, merged)

