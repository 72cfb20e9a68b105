"""CSV exports read back equal to their reports: quoting, doubled quotes, header, NULL as empty."""

from shoplens.operators.orders import order_export_rows
from shoplens.operators.products import stock_alert_list
from shoplens.sources import exports
from shoplens.sources.tables import Tables


def test_order_export_round_trip(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    path = str(tmp_path / "orders")
    exports.export_orders_csv(t, path)
    back = exports.read_csv(spark, path)
    assert "Payment Method" in back.columns
    want = sorted(tuple("" if v is None else str(v) for v in r) for r in order_export_rows(t).collect())
    got = sorted(tuple("" if v is None else v for v in r) for r in back.collect())
    assert got == want


def test_quotes_are_doubled(spark, tmp_path):
    # made-up row with a quote, a comma and a null
    df = spark.createDataFrame([('say "hi", ok', None)], "a string, b string")
    path = str(tmp_path / "q")
    exports.write_csv(df, path, single_file=True)
    text = "".join(p.read_text() for p in (tmp_path / "q").glob("*.csv"))
    assert text.splitlines() == ['"a","b"', '"say ""hi"", ok",""']


def test_alert_export_headings(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    path = str(tmp_path / "alerts")
    exports.export_alerts_csv(t, path)
    back = exports.read_csv(spark, path)
    assert back.columns == ["SKU", "Product", "Category", "Stock Level", "Threshold", "Units Needed", "Alert Type", "Price"]
    assert back.count() == stock_alert_list(t).count()


def test_export_refuses_an_existing_folder(spark, sf_dir, tmp_path):
    import pytest

    (tmp_path / "taken").mkdir()
    (tmp_path / "taken" / "keep.txt").write_text("not ours")
    with pytest.raises(Exception):
        exports.export_alerts_csv(Tables(spark, sf_dir), str(tmp_path / "taken"))
    assert (tmp_path / "taken" / "keep.txt").read_text() == "not ours"
