from datetime import timedelta

from marketlake import schemas
from marketlake.functions.epochs import to_epoch_ms
from marketlake.operators import metadata, routes, symbols
from marketlake.operators.symbols import PLAIN_USDT, SymbolFilter
from marketlake.plans import discovery
from tests.builders import NOW, make_df, listing, pages, responses
from tests.comparing import rows_of

# Market, symbol and expected result: base/quote plus any attributes, or '-' if it cannot be parsed.
SYMBOL_CASES = """
    spot BTCUSDT BTC/USDT
    spot ETHBTC ETH/BTC
    spot BTCU BTC/U
    spot BTCEURI BTC/EURI
    spot XRPRLUSD XRP/RLUSD
    spot BTCUSD1 BTC/USD1
    spot BTCUSDSOLD BTC/USDSOLD
    spot BTCPAX BTC/PAX
    spot 沅永氹USDT 沅永氹/USDT
    spot BNBUPUSDT BNBUP/USDT leveraged
    spot BTCDOWNUSDT BTCDOWN/USDT leveraged
    spot JUPUSDT JUP/USDT
    spot SYRUPUSDT SYRUP/USDT
    spot USDCUSDT USDC/USDT stable
    spot USDSBUSDT USDSB/USDT stable
    spot SUSDUSDT SUSD/USDT stable
    spot USDSBUSDSOLD USDSB/USDSOLD stable
    spot ADAEUR ADA/EUR
    spot ARBIDR ARB/IDR
    spot BNBUSD BNB/USD
    spot USDTUSD USDT/USD
    spot LUNAUSDT_SETTLED LUNA/USDT
    spot LUNAUSDT_SETTLED1 LUNA/USDT
    spot XYZABC -
    spot USDT -
    um BTCUSDT BTC/USDT perpetual
    um BTCUPUSDT BTCUP/USDT perpetual
    um AERGOUSDTSETTLED AERGO/USDT perpetual
    um ICPUSDT_SETTLED ICP/USDT perpetual
    um ICPUSDT_SETTLED1 ICP/USDT perpetual
    um ETHUSDT_240927 ETH/USDT delivery
    cm BTCUSD_PERP BTC/USD perpetual
    cm BTCUSD_PERP_SETTLED2 BTC/USD perpetual
    cm DOTUSD_240927 DOT/USD delivery
    cm BTCUSD -
    cm BTCUSD_FOO -
    cm USD_PERP -
    options BTCUSDT -
"""


def named(spark, pairs):
    rows = [dict(zip(schemas.INSTRUMENT_KEY, pair)) for pair in pairs]
    return make_df(
        spark, schemas.columns_of_type("string", *schemas.INSTRUMENT_KEY), rows
    )


def test_parses_symbols_with_market_specific_rules(spark):
    def describe_symbol(row):
        flags = [row.is_leverage and "leveraged", row.is_stable_pair and "stable"]
        attributes = [row.contract_type, *flags]
        pair = f"{row.base_asset}/{row.quote_asset}"
        return [pair, *filter(None, attributes)] if row.base_asset else ["-"]

    cases = [line.split() for line in SYMBOL_CASES.strip().splitlines()]
    parsed_rows = symbols.parse_symbols(named(spark, cases)).collect()
    assert sorted(
        [row.trade_type, row.symbol, *describe_symbol(row)] for row in parsed_rows
    ) == sorted(cases)


def test_symbol_filter_ignores_options_not_applicable_to_market(spark):
    expected = [
        ("cm", "BTCUSD_240927", "filtered_out"),
        ("cm", "BTCUSD_PERP", "matched"),
        ("spot", "BNBUPUSDT", "filtered_out"),
        ("spot", "BTCUSDT", "matched"),
        ("spot", "ETHBTC", "filtered_out"),
        ("spot", "USDCUSDT", "filtered_out"),
        ("um", "BAD", "unmatched"),
        ("um", "BTCUSDT", "matched"),
        ("um", "ETHUSDT_240927", "filtered_out"),
    ]
    classified_df = symbols.classify_symbols(named(spark, expected), PLAIN_USDT)
    assert rows_of(classified_df, *schemas.INSTRUMENT_KEY, "status") == expected


def test_filter_catalog_applies_all_options(spark):
    rows = [{"trade_type": "spot", "quote_asset": "USDT", "contract_type": ""}]
    catalog_df = make_df(spark, schemas.SYMBOLS, rows)
    no_leverage_filter = SymbolFilter(["usdt"], exclude_leveraged=True)
    assert symbols.filter_catalog(catalog_df, {"spot": no_leverage_filter}).count() == 1
    assert symbols.filter_catalog(catalog_df, {"spot": PLAIN_USDT}).count() == 0


def test_metadata_is_fresh_for_exactly_an_hour(spark):
    hour_ago = to_epoch_ms(NOW - timedelta(hours=1))
    fetch_times = {"spot": hour_ago, "um": hour_ago - 1}
    rows = [
        {"trade_type": market, "fetched_at": ts} for market, ts in fetch_times.items()
    ]
    freshness_df = metadata.catalog_freshness(
        make_df(spark, schemas.SYMBOLS, rows), NOW
    )
    assert rows_of(freshness_df, "trade_type", "is_stale") == [
        ("cm", True),
        ("spot", False),
        ("um", True),
    ]


def test_symbol_refresh_replaces_only_refreshed_markets(spark, lake):
    exchange_info = {"symbols": [{"symbol": "AAUSDT"}, {"symbol": "BBUSDT"}]}
    response_rows = [
        {"trade_type": market, "body": exchange_info} for market in ("spot", "um", "cm")
    ]
    responses_df = responses(spark, response_rows, endpoint="exchangeInfo")
    discovery.refresh_symbols_from_api(
        responses_df, lake, ["spot", "um"], allowed=["AAUSDT"]
    )
    listing_pages_df = pages(
        spark, [{"body": listing(prefixes=["x/CCUSDT/", "x/NONSENSE/"])}]
    )

    discovery.refresh_symbols_from_archive(
        listing_pages_df, lake, NOW, only_if_empty=True
    )
    assert rows_of(lake.table("symbols").read(), "symbol") == [("AAUSDT",), ("AAUSDT",)]
    discovery.refresh_symbols_from_archive(listing_pages_df, lake, NOW)
    stored_rows = rows_of(
        lake.table("symbols").read(), "trade_type", "symbol", "source"
    )
    assert stored_rows == [("spot", "CCUSDT", "archive"), ("um", "AAUSDT", "api")]


def test_conversion_routes_span_multiple_hops_and_break_ties_by_name(
    spark, monkeypatch
):
    monkeypatch.setattr(routes, "LEVELS_PER_CHECKPOINT", 2)
    pairs = [("A", "USDT"), *"AB DB CB BC ED EC EF XY".split()]
    rows = [
        {"symbol": base + quote, "base_asset": base, "quote_asset": quote}
        for base, quote in pairs
    ]
    routes_df = routes.find_conversion_routes(
        make_df(spark, schemas.SYMBOLS, rows, trade_type="spot")
    )
    assert rows_of(routes_df) == [
        ("A", 1, "USDT", "AUSDT"),
        ("B", 2, "A", "AB"),
        ("C", 3, "B", "BC"),
        ("D", 3, "B", "DB"),
        ("E", 4, "C", "EC"),
        ("F", 5, "E", "EF"),
        ("USDT", 0, None, None),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]
