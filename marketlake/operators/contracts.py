"""Data contracts: the schema and validation rules that incoming rows must satisfy.

Validation is a projection, so it needs no shuffle and also works on streams. Input columns may be
strings or already typed. Each violation has one of these reasons:

- 'null': a required column is null.
- 'type': a value cannot be parsed as its column's type.
- 'rule_failed': a rule evaluated to false.
- 'rule_error': a rule could not be evaluated, because an input is null or invalid, or it raised.
- 'missing_column': the column is missing from the input; this is reported once, not per row.
"""

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import null_to_zero
from marketlake.functions.text import parse_as
from marketlake.markets import EXCHANGE, FUTURES_MARKETS
from marketlake.schemas import WIRE_CANDLE, Schema


@dataclass(frozen=True)
class Rule:
    """A named validation rule. `holds` takes the parsed `columns` and returns a boolean column."""

    name: str
    columns: Sequence[str]
    holds: Callable[..., Column]

    @classmethod
    def from_python(
        cls, name: str, columns: Sequence[str], holds: Callable[..., bool]
    ) -> "Rule":
        """Create a rule from a row-level Python predicate, for logic with no column expression."""

        def evaluate_row(row: dict) -> bool | None:
            try:
                return bool(holds(*row.values()))
            except Exception:
                return None

        def evaluate_batch(batch: pa.Array) -> pa.Array:
            return pa.array(map(evaluate_row, batch.to_pylist()), pa.bool_())

        def apply_udf(*cols: Column) -> Column:
            return F.arrow_udf(evaluate_batch, "boolean")(F.struct(*cols))

        return cls(name, columns, apply_udf)


@dataclass(frozen=True)
class DataContract:
    """The expected schema, keys and rules for one source, market and data type."""

    source: str
    market: str
    data_type: str
    schema: Schema
    keys: Sequence[str] = ()
    nullable: Sequence[str] = ()
    rules: Sequence[Rule] = field(default=(), compare=False)

    def __post_init__(self) -> None:
        if not self.schema:
            raise ValueError("a contract needs a schema")
        referenced = {
            *self.keys,
            *self.nullable,
            *(name for rule in self.rules for name in rule.columns),
        }
        if unknown := sorted(referenced.difference(self.schema)):
            raise ValueError(
                f"columns outside the contract's schema: {', '.join(unknown)}"
            )

    def to_json(self) -> str:
        """Serialize the contract to JSON. Rules are omitted because they contain code."""
        return json.dumps(
            {name: value for name, value in vars(self).items() if name != "rules"}
        )

    @classmethod
    def from_json(cls, json_str: str, rules: Sequence[Rule] = ()) -> "DataContract":
        """Deserialize a contract written by `to_json` and attach the given `rules`."""
        return cls(**json.loads(json_str), rules=rules)


class ContractRegistry:
    """A registry of contracts keyed by source, market and data type."""

    def __init__(self, contracts: Iterable[DataContract] = ()):
        self._contracts: dict[tuple[str, str, str], DataContract] = {}
        for contract in contracts:
            self.register(contract)

    def __iter__(self) -> Iterator[DataContract]:
        return iter(self._contracts.values())

    def register(self, contract: DataContract) -> None:
        """Register a contract, replacing any existing one with the same key."""
        self._contracts[contract.source, contract.market, contract.data_type] = contract

    def get(self, source: str, market: str, data_type: str) -> DataContract:
        """Return the registered contract, or raise `KeyError` if there is none."""
        return self._contracts[source, market, data_type]


def positive_rule(column: str) -> Rule:
    """Create a rule requiring a column to be greater than 0."""
    return Rule(f"{column}_positive", [column], lambda value: value > 0)


def nonnegative_rule(column: str) -> Rule:
    """Create a rule requiring a column to be at least 0."""
    return Rule(f"{column}_nonnegative", [column], lambda value: value >= 0)


FUTURES_CANDLE_RULES = (
    positive_rule("open"),
    positive_rule("close"),
    Rule("low_le_high", ["low", "high"], operator.le),
    nonnegative_rule("volume"),
)

SPOT_CANDLE_RULES = (
    *FUTURES_CANDLE_RULES,
    Rule("high_ge_open", ["high", "open"], operator.ge),
    Rule("high_ge_close", ["high", "close"], operator.ge),
    Rule("low_le_open", ["low", "open"], operator.le),
    Rule("low_le_close", ["low", "close"], operator.le),
    nonnegative_rule("quote_volume"),
    Rule("close_after_open", ["close_time", "open_time"], operator.gt),
)


def create_default_registry() -> ContractRegistry:
    """Create a registry containing the exchange's candle contracts."""
    rules_by_market = {
        "spot": SPOT_CANDLE_RULES,
        **dict.fromkeys(FUTURES_MARKETS, FUTURES_CANDLE_RULES),
    }
    return ContractRegistry(
        DataContract(
            EXCHANGE, market, "klines", WIRE_CANDLE, ["open_time"], rules=market_rules
        )
        for market, market_rules in rules_by_market.items()
    )


def find_violations(
    df: DataFrame, contract: DataContract, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per violation, with `id_cols`, `check_name`, `reason` and `bad_value`."""
    parsed_df, column_reasons, rule_reasons = _evaluate_contract(df, contract)
    null_string = F.lit(None).cast("string")
    checks = [
        *(
            (name, reason, F.col(_text(name)))
            for name, reason in column_reasons.items()
        ),
        *((name, reason, null_string) for name, reason in rule_reasons.items()),
    ]
    stacked_checks = F.stack(
        F.lit(len(checks)), *(F.lit(item) for check in checks for item in check)
    )
    violations_df = parsed_df.select(
        *id_cols, stacked_checks.alias("check_name", "reason", "bad_value")
    )
    violations_df = violations_df.where(F.col("reason").isNotNull())
    if missing_cols := _missing_columns(df, contract):
        nonzero_count_df = df.select(F.count("*").alias("rows")).where("rows > 0")
        missing_cols_df = nonzero_count_df.select(
            F.explode(F.lit(missing_cols)).alias("check_name"),
            F.lit("missing_column").alias("reason"),
        )
        violations_df = violations_df.unionByName(
            missing_cols_df, allowMissingColumns=True
        )
    return violations_df


def find_duplicate_keys(
    df: DataFrame, contract: DataContract, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the contract keys duplicated within each group, with their count in `copies`.

    This is the only check that needs a shuffle, so it is separate from `find_violations`.
    """
    key_counts_df = df.groupBy(*group_cols, *contract.keys).agg(
        F.count("*").alias("copies")
    )
    return key_counts_df.where(F.col("copies") > 1)


def with_error_counts(df: DataFrame, contract: DataContract) -> DataFrame:
    """Add per-row `field_errors` and `rule_errors` counts."""
    parsed_df, column_reasons, rule_reasons = _evaluate_contract(df, contract)

    def count_errors(reasons: dict[str, Column]) -> Column:
        flags = (reason.isNotNull().cast("int") for reason in reasons.values())
        return reduce(operator.add, flags, F.lit(0))

    return parsed_df.select(
        *df.columns,
        count_errors(column_reasons).alias("field_errors"),
        count_errors(rule_reasons).alias("rule_errors"),
    )


def summarize_validation(
    df: DataFrame, contract: DataContract, by: Sequence[str] = ()
) -> DataFrame:
    """Return row and error counts and a `passed` flag per group. Without `by`, empty input passes."""
    row_errors = F.col("field_errors") + F.col("rule_errors")
    schema_errors = F.when(
        F.col("row_count") > 0, len(_missing_columns(df, contract))
    ).otherwise(0)
    totals_df = (
        with_error_counts(df, contract)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            null_to_zero(F.sum("field_errors")).alias("field_errors"),
            null_to_zero(F.sum("rule_errors")).alias("rule_errors"),
            F.count_if(row_errors > 0).alias("failed_rows"),
        )
    )
    return totals_df.select(
        *by,
        "row_count",
        "field_errors",
        "rule_errors",
        (row_errors + schema_errors).alias("error_count"),
        "failed_rows",
        (row_errors + schema_errors == 0).alias("passed"),
    )


def _text(column: str) -> str:
    return f"_text_{column}"


def _value_column_name(column: str) -> str:
    return f"_value_{column}"


def _missing_columns(df: DataFrame, contract: DataContract) -> list[str]:
    existing_cols = set(df.columns)
    return [name for name in contract.schema if name not in existing_cols]


def _evaluate_contract(
    df: DataFrame, contract: DataContract
) -> tuple[DataFrame, dict[str, Column], dict[str, Column]]:
    """Return `df` with string and parsed columns, plus violation reasons by column and by rule."""
    missing_cols = _missing_columns(df, contract)
    text_cols = {
        _text(name): (F.lit(None) if name in missing_cols else F.col(name)).cast(
            "string"
        )
        for name in contract.schema
    }
    parsed_cols = [
        parse_as(_text(name), dtype).alias(_value_column_name(name))
        for name, dtype in contract.schema.items()
    ]
    # Use a generator expression (inline) so each value is parsed once, however many rules use it.
    parsed_df = df.withColumns(text_cols).select(
        "*", F.inline(F.array(F.struct(*parsed_cols)))
    )

    def column_reason(name: str) -> Column:
        null_reason = None if name in contract.nullable else "null"
        return F.when(F.isnull(_text(name)), null_reason).when(
            F.isnull(_value_column_name(name)), "type"
        )

    def rule_reason(rule: Rule) -> Column:
        inputs = [F.col(_value_column_name(name)) for name in rule.columns]
        passed = rule.holds(*inputs)
        has_null = reduce(operator.or_, map(F.isnull, [*inputs, passed]))
        return F.when(has_null, "rule_error").when(~passed, "rule_failed")

    return (
        parsed_df,
        {name: column_reason(name) for name in contract.schema},
        {rule.name: rule_reason(rule) for rule in contract.rules},
    )
