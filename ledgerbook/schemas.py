"""Table specifications for the ledger extracts, the detail layer and the marts.

A :class:`TableSpec` says everything the loader needs to turn raw extract lines
into a keyed detail table: the source columns and their types, the key, which
columns must be filled, maximum text widths, how text is cleaned and which
columns keep the value of the first line that loaded a key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

AMOUNT = T.DecimalType(19, 4)
RATE = T.DecimalType(14, 8)
CONVERTED = T.DecimalType(34, 12)
DAY_SUM = T.DecimalType(29, 4)

# Columns every extract line carries: the file it came in, its line number in
# that file and the extract time stamped by the source system.
LANDING_COLUMNS = ("file_name", "row_no", "file_ts")
# Order in which lines of one key are applied: the last line wins.
LINE_ORDER = ("file_ts", "file_name", "row_no")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    text: tuple[str, ...] = ()
    strip_trailing_commas: tuple[str, ...] = ()
    # Text columns holding a date in one of several formats; parsed on load.
    date_text: tuple[str, ...] = ()
    keep_first: tuple[str, ...] = ()
    partition_by: str | None = None
    # The date column whose month partitions the table, if no column of its own does.
    month_of: str | None = None
    # Column of the entity whose versions the table holds, with its validity
    # interval, for versioned dimensions.
    entity: str | None = None
    valid_from: str | None = None
    valid_to: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t) for c, t in self.columns])

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.column_names if c not in self.key]

    @property
    def required(self) -> list[str]:
        seen = []
        for c in (*self.key, *self.not_null):
            if c not in seen:
                seen.append(c)
        return seen


S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()

POSTINGS = TableSpec(
    name="ft_posting_f",
    columns=(
        ("oper_date", D),
        ("credit_account_rk", L),
        ("debet_account_rk", L),
        ("credit_amount", AMOUNT),
        ("debet_amount", AMOUNT),
    ),
    key=("oper_date", "credit_account_rk", "debet_account_rk"),
    partition_by="oper_date",
)

BALANCES = TableSpec(
    name="ft_balance_f",
    columns=(
        ("on_date", D),
        ("account_rk", L),
        ("currency_rk", L),
        ("balance_out", AMOUNT),
    ),
    key=("on_date", "account_rk"),
    date_text=("on_date",),
    partition_by="on_date",
)

ACCOUNTS = TableSpec(
    name="md_account_d",
    columns=(
        ("data_actual_date", D),
        ("data_actual_end_date", D),
        ("account_rk", L),
        ("account_number", S),
        ("char_type", S),
        ("currency_rk", L),
        ("currency_code", S),
    ),
    key=("data_actual_date", "account_rk"),
    not_null=("data_actual_end_date", "account_number", "char_type", "currency_rk", "currency_code"),
    widths={"account_number": 20, "char_type": 1, "currency_code": 4},
    text=("account_number", "char_type", "currency_code"),
    partition_by="start_month",
    month_of="data_actual_date",
    entity="account_rk",
    valid_from="data_actual_date",
    valid_to="data_actual_end_date",
)

CURRENCIES = TableSpec(
    name="md_currency_d",
    columns=(
        ("currency_rk", L),
        ("data_actual_date", D),
        ("data_actual_end_date", D),
        ("currency_code", S),
        ("code_iso_char", S),
    ),
    key=("currency_rk", "data_actual_date"),
    widths={"currency_code": 14, "code_iso_char": 14},
    text=("currency_code", "code_iso_char"),
    entity="currency_rk",
    valid_from="data_actual_date",
    valid_to="data_actual_end_date",
)

RATES = TableSpec(
    name="md_exchange_rate_d",
    columns=(
        ("data_actual_date", D),
        ("data_actual_end_date", D),
        ("currency_rk", L),
        ("reduced_cource", RATE),
        ("code_iso_num", S),
    ),
    key=("data_actual_date", "currency_rk"),
    text=("code_iso_num",),
    entity="currency_rk",
    valid_from="data_actual_date",
    valid_to="data_actual_end_date",
)

_CHART_TEXT = (
    "chapter", "chapter_name", "section_name", "subsection_name", "ledger1_account_name",
    "ledger_account_name", "characteristic", "pair_account", "min_term", "min_term_measure",
    "max_term", "max_term_measure", "ledger_acc_full_name_translit", "is_revaluation", "is_correct",
)

CHART = TableSpec(
    name="md_ledger_account_s",
    columns=(
        ("chapter", S),
        ("chapter_name", S),
        ("section_number", I),
        ("section_name", S),
        ("subsection_name", S),
        ("ledger1_account", I),
        ("ledger1_account_name", S),
        ("ledger_account", I),
        ("ledger_account_name", S),
        ("characteristic", S),
        ("is_resident", I),
        ("is_reserve", I),
        ("is_reserved", I),
        ("is_loan", I),
        ("is_reserved_assets", I),
        ("is_overdue", I),
        ("is_interest", I),
        ("pair_account", S),
        ("start_date", D),
        ("end_date", D),
        ("is_rub_only", I),
        ("min_term", S),
        ("min_term_measure", S),
        ("max_term", S),
        ("max_term_measure", S),
        ("ledger_acc_full_name_translit", S),
        ("is_revaluation", S),
        ("is_correct", S),
    ),
    key=("ledger_account", "start_date"),
    # Declared text widths of the chart columns that are checked on load.
    widths={
        "chapter": 3, "characteristic": 10, "pair_account": 5, "ledger_account_name": 173,
        "min_term": 3, "min_term_measure": 3, "max_term": 3, "max_term_measure": 3,
        "ledger_acc_full_name_translit": 3, "is_revaluation": 3, "is_correct": 3,
    },
    text=_CHART_TEXT,
    strip_trailing_commas=("is_correct",),
    # The chart upsert never updates these three columns once a key exists.
    keep_first=("ledger_account_name", "is_loan", "max_term"),
    entity="ledger_account",
    valid_from="start_date",
    valid_to="end_date",
)

EXTRACTS: dict[str, TableSpec] = {
    s.name: s for s in (POSTINGS, BALANCES, ACCOUNTS, CURRENCIES, RATES, CHART)
}

# ---------------------------------------------------------------- marts

TURNOVER_COLUMNS = (
    ("on_date", D),
    ("account_rk", L),
    ("credit_amount", AMOUNT),
    ("credit_amount_rub", CONVERTED),
    ("debet_amount", AMOUNT),
    ("debet_amount_rub", CONVERTED),
)
TURNOVER_SCHEMA = T.StructType([T.StructField(c, t) for c, t in TURNOVER_COLUMNS])

DAILY_BALANCE_SCHEMA = T.StructType([
    T.StructField("on_date", D),
    T.StructField("account_rk", L),
    T.StructField("version_date", D),
    T.StructField("anchor_date", D),
    T.StructField("balance", DAY_SUM),
    T.StructField("balance_rub", T.DecimalType(38, 12)),
])

F101_MEASURES = tuple(
    f"{m}_{k}"
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out")
    for k in ("rub", "val", "total")
)
F101_COLUMNS = (
    ("from_date", D),
    ("to_date", D),
    ("chapter", S),
    ("ledger_account", S),
    ("characteristic", S),
    *((m, CONVERTED) for m in F101_MEASURES),
)
F101_SCHEMA = T.StructType([T.StructField(c, t) for c, t in F101_COLUMNS])

MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", S),
    T.StructField("seq", I),
    T.StructField("chunk_no", I),
    T.StructField("date_time", T.TimestampType()),
    T.StructField("message", S),
    T.StructField("message_type", I),
    T.StructField("usename", S),
    T.StructField("application_name", S),
])

# Every file that a load has read: what it was like then, and how many of its lines were read and rejected.
LOADED_FILES_SCHEMA = T.StructType([
    T.StructField("run_id", S),
    T.StructField("file_name", S),
    T.StructField("file_ts", T.TimestampNTZType()),
    T.StructField("size", L),
    T.StructField("loaded", T.TimestampType()),
    T.StructField("rows_read", L),
    T.StructField("rows_rejected", L),
])

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", S),
    T.StructField("table_name", S),
    T.StructField("file_name", S),
    T.StructField("started", T.TimestampType()),
    T.StructField("finished", T.TimestampType()),
    T.StructField("status", S),
    T.StructField("rows_read", L),
    T.StructField("rows_rejected", L),
    T.StructField("keys_inserted", L),
    T.StructField("keys_updated", L),
])
