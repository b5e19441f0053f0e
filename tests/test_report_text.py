"""Display text of the report tables, from invented rows in which every cell has a value of its own."""

from tidemark.plans import reports


def rendered(frame) -> list[dict]:
    return [r.asDict() for r in frame.collect()]


def test_performance_text(spark):
    row = {
        "position": 1, "series": "AAA", "price": 12345.678, "change_7d": 0.0123, "epoch_change_pct": -4.567, "mtd_change": 0.2,
        "change_90d": -0.35, "ytd_change": 12.5, "cagr": 0.0, "sharpe": 1.236, "corr_90d": -0.714, "low_52w": 999.5, "high_52w": 1234567.0,
    }
    empty = {c: None for c in row} | {"position": 2, "series": "BBB"}
    kinds = ", ".join(f"{c} {'int' if c == 'position' else 'string' if c == 'series' else 'double'}" for c in row)
    first, second = rendered(reports.performance_text(spark.createDataFrame([tuple(empty.values()), tuple(row.values())], kinds)))
    colors = {
        "change_7d_color": "green", "epoch_change_pct_color": "red", "mtd_change_color": "green", "change_90d_color": "red",
        "ytd_change_color": "green", "cagr_color": "black", "sharpe_color": "green", "corr_90d_color": "red",
    }
    assert first == {
        "position": 1, "series": "AAA", "price": "12,345.68", "change_7d": "1.23%", "epoch_change_pct": "-4.57%", "mtd_change": "20.00%",
        "change_90d": "-35.00%", "ytd_change": "1250.00%", "cagr": "0.00%", "sharpe": "1.24", "corr_90d": "-0.71", "low_52w": "999.50",
        "high_52w": "1,234,567.00",
    } | colors
    assert second == empty | dict.fromkeys(colors, "black")


def test_fundamentals_text(spark):
    changes = (0.011, 2.2, -0.033, 0.44, 0.0, None)
    rows = [
        (1, "TxCnt", 1234.4, 1000.0, 2000.6, *changes),
        (2, "RevUSD", 5000000.2, 400.0, 6000000.0, *changes),
        (3, "held_pct", 61.234, 50.0, 70.5, *changes),
        (4, "another", 1.5, None, 2500.0, *changes),
    ]
    names = ["change_7d", "epoch_change_pct", "mtd_change", "change_90d", "ytd_change", "cagr_4y"]
    kinds = ", ".join(f"{c} double" for c in ["value", "low_52w", "high_52w", *names])
    got = rendered(reports.fundamentals_text(spark.createDataFrame(rows, f"position int, metric string, {kinds}")))
    assert [(r["metric"], r["value"], r["low_52w"], r["high_52w"]) for r in got] == [
        ("TxCnt", "1,234", "1,000", "2,001"),
        ("RevUSD", "$5,000,000", "$400", "$6,000,000"),
        ("held_pct", "61.23%", "50.00%", "70.50%"),
        ("another", "1.50", None, "2,500.00"),
    ]
    for r in got:
        assert [r[c] for c in names] == ["1.10%", "2.20%", "-3.30%", "44.00%", "0.00%", None]
        assert [r[f"{c}_color"] for c in names] == ["green", "green", "red", "green", "black", "black"]


def test_valuation_text(spark):
    kinds = "position int, model string, model_price double, epoch_change_pct double, price double, buy_target double, sell_target double"
    row = (1, "made up", 54321.4, -1.236, 100.0, 20000.0, 300000.0, -0.25, 0.5, 0.0)
    frame = spark.createDataFrame([row], f"{kinds}, gap_to_buy double, gap_to_model double, gap_to_sell double")
    assert rendered(reports.valuation_text(frame)) == [{
        "position": 1, "model": "made up", "model_price": "$54,321", "epoch_change_pct": "-1.24%", "price": "$100", "buy_target": "$20,000",
        "sell_target": "$300,000", "gap_to_buy": "-25.00%", "gap_to_model": "50.00%", "gap_to_sell": "0.00%",
        "epoch_change_pct_color": "red", "gap_to_buy_color": "red", "gap_to_model_color": "green", "gap_to_sell_color": "black",
    }]
