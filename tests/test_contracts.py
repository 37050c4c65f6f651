import pytest

from marketlake.operators import contracts
from marketlake.operators.contracts import DataContract, Rule
from tests.builders import make_df, raw_klines
from tests.comparing import rows_of

SCHEMA = {"id": "bigint", "price": "decimal(38,18)", "note": "string"}


def make_contract(*rules):
    return DataContract("me", "spot", "trades", SCHEMA, ["id"], ["note"], rules)


def test_swapped_high_and_low_violate_five_rules(spark):
    swapped_df = raw_klines(
        spark, [{"open": "2", "close": "2", "high": "1", "low": "3"}, {}]
    )
    contract = contracts.create_default_registry().get("exch", "spot", "klines")
    assert rows_of(contracts.summarize_validation(swapped_df, contract)) == [
        (2, 0, 5, 5, 1, False)
    ]


def test_reports_reason_for_each_violation_type(spark):
    prices = [1.0, -100.0, None, float("nan")]
    rows = [{"id": row_id, "price": price} for row_id, price in enumerate(prices)]
    typed_df = make_df(spark, {"id": "bigint", "price": "double"}, rows)
    violations_df = contracts.find_violations(
        typed_df, make_contract(contracts.positive_rule("price")), ["id"]
    )
    assert set(map(tuple, violations_df.collect())) == {
        (1, "price_positive", "rule_failed", None),
        (2, "price", "null", None),
        (2, "price_positive", "rule_error", None),
        (3, "price", "type", "NaN"),
        (3, "price_positive", "rule_error", None),
        (None, "note", "missing_column", None),
    }


def test_python_rule_exception_is_reported_as_rule_error(spark):
    df = make_df(
        spark, dict.fromkeys(SCHEMA, "string"), [{"id": n} for n in "012"], price="2"
    )
    rule = Rule.from_python(
        "per_id", ["price", "id"], lambda price, row_id: price / row_id > 1
    )
    violations_df = contracts.find_violations(df, make_contract(rule), ["id"])
    assert rows_of(violations_df, "id", "reason") == [
        ("0", "rule_error"),
        ("2", "rule_failed"),
    ]


def test_duplicate_key_check_is_opt_in(spark):
    df = raw_klines(spark, [{}, {}, {"symbol": "B"}])
    contract = contracts.create_default_registry().get("exch", "um", "klines")
    assert contracts.find_violations(df, contract).isEmpty()
    assert rows_of(contracts.find_duplicate_keys(df, contract, ["symbol"])) == [
        ("AAUSDT", "1", 2)
    ]


def test_empty_dataframe_passes_despite_missing_columns(spark):
    summary_df = contracts.summarize_validation(
        make_df(spark, {"other": "int"}, []), make_contract()
    )
    assert rows_of(summary_df, "row_count", "error_count", "passed") == [(0, 0, True)]


@pytest.mark.parametrize("schema, keys", [({}, []), (SCHEMA, ["absent"])])
def test_contract_rejects_empty_schema_or_unknown_key_column(schema, keys):
    with pytest.raises(ValueError):
        DataContract("me", "spot", "trades", schema, keys)


def test_contract_is_registered_and_serialized_without_rules():
    contract = make_contract(contracts.positive_rule("price"))
    registry = contracts.create_default_registry()
    with pytest.raises(KeyError):
        registry.get("me", "spot", "trades")
    registry.register(contract)
    serialized = registry.get("me", "spot", "trades").to_json()
    assert "price_positive" not in serialized
    assert DataContract.from_json(serialized) == contract
