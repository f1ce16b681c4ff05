"""Returns of shares on small made-up bars and dividends."""

import pytest

from millrace.operators import returns

BARS = [("A", "2020-03-02", 10.0), ("A", "2020-12-30", 20.0), ("A", "2022-06-01", 0.0), ("A", "2023-01-02", 5.0), ("B", "2021-01-04", 1.0)]
PAID = [("A", "2020-03-02", 9.0), ("A", "2020-05-01", 1.0), ("A", "2020-12-30", 2.0), ("A", "2020-12-31", 4.0), ("A", "2021-07-01", 8.0)]
PAID += [("A", "2022-06-02", 1.0), ("A", "2023-01-03", 16.0), ("B", "2020-01-01", 7.0), ("C", "2021-01-01", 7.0)]


@pytest.fixture()
def tables(spark):
    return spark.createDataFrame(BARS, "symbol string, date string, close double"), spark.createDataFrame(PAID, "symbol string, date string, dividend double")


def test_each_dividend_counts_in_one_year(tables):
    found = {(row.symbol, row.year): row for row in returns.annual_total_return(*tables).collect()}
    assert {key: row.dividends for key, row in found.items()} == {("A", 2020): 3, ("A", 2022): 12, ("A", 2023): 1, ("B", 2021): 0}
    assert {key: row.growth for key, row in found.items()} == {("A", 2020): 2.3, ("A", 2022): 0.6, ("A", 2023): None, ("B", 2021): 1}
    assert found["A", 2022].start_date == "2020-12-30" and found["B", 2021].start_date == "2021-01-04"


def test_dividends_buy_at_the_next_close(tables):
    found = {(row.symbol, row.date): row.shares for row in returns.dividend_reinvestment(*tables).collect()}
    second = (1 + 1 / 20) * (1 + 2 / 20)
    expected = {("A", "2020-03-02"): 1, ("A", "2020-12-30"): second, ("A", "2022-06-01"): second, ("A", "2023-01-02"): second * 1.2, ("B", "2021-01-04"): 1}
    assert found == pytest.approx(expected)
