"""A tiny made-up sales dataset with hand-computable results and odd rows:
a repeated line, a line without header, a line at an unknown site, the
anonymous sentinel card, a card listed with two households, one household
with two cards, an excluded cash-and-carry store, e-commerce sales, Spanish
brand and e-commerce exclusions and a Spanish store without chain name."""

from __future__ import annotations

import datetime as dt
import decimal
import os

LINE_SCHEMA = (
    "country_key string, date_key date, site_key string, trx_key string, trx_type string, rec_src string, "
    "line_num int, item_key string, sal_amt_wtax decimal(18,2), euro_rate decimal(12,6), "
    "sal_unit_qty decimal(12,3), card_flag string, promo_flag string, load_ts timestamp"
)
HEADER_SCHEMA = (
    "country_key string, date_key date, site_key string, trx_key string, trx_type string, rec_src string, "
    "activity_type string, card_key string, cust_id string, business_brand string, delivery_channel string, "
    "business_service string, load_ts timestamp"
)
CARD_SCHEMA = "card_key string, account_key string, country_key string, card_status string, issued_on date"
SITE_SCHEMA = "site_key string, country_key string, main_site_key string, site_type string, site_name string"
STORE_SCHEMA = (
    "store_key string, country_key string, chain_type_key string, chain_type_desc string, store_name string, "
    "opened_on date"
)

JUNE = dt.date(2024, 6, 10)
D = decimal.Decimal


def _ts(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, 12, 0, 0)


def _line(country, day, site, trx, amt, qty, card="0", promo="0", num=1):
    return (country, day, site, trx, "S", "POS", num, "8000000000001", D(amt), D("1.000000"), D(qty), card, promo,
            _ts(day))


def _header(country, day, site, trx, card=None, cust=None, brand="Main", activity="STORE"):
    return (country, day, site, trx, "S", "POS", activity, card, cust, brand, "STORE", "Food", _ts(day))


def lines():
    prior1, prior2 = dt.date(2023, 1, 15), dt.date(2023, 2, 10)
    return [
        _line("ITA", JUNE, "0001", "T1", "10.00", "1.500", card="1", promo="1", num=1),
        _line("ITA", JUNE, "0001", "T1", "5.00", "1.000", card="1", num=2),
        _line("ITA", JUNE, "0001", "T1", "5.00", "1.000", card="1", num=2),  # repeated row
        _line("ITA", JUNE, "0001", "T2", "20.00", "2.000"),
        _line("ITA", JUNE, "0001", "T3", "7.00", "0.500", card="1"),
        _line("ITA", JUNE, "0002", "T4", "100.00", "1.000", card="1"),  # cash-and-carry store
        _line("ITA", JUNE, "9001", "T5", "30.00", "1.000", card="1"),  # e-commerce drive
        _line("ITA", JUNE, "0001", "T6", "3.00", "1.000", card="1"),  # no header
        _line("ITA", JUNE, "9999", "T9", "50.00", "1.000", card="1"),  # unknown site
        _line("ITA", prior1, "0001", "T7", "1.00", "1.000", card="1"),
        _line("ITA", prior2, "0001", "T8", "1.00", "1.000", card="1"),
        _line("ESP", JUNE, "0001", "E1", "10.00", "1.000"),
        _line("ESP", JUNE, "0002", "E2", "4.00", "1.000"),
        _line("ESP", JUNE, "0001", "E3", "6.00", "1.000"),
        _line("ESP", JUNE, "0001", "E4", "100.00", "1.000"),
        _line("ESP", JUNE, "0001", "E5", "100.00", "1.000"),
        _line("ESP", JUNE, "0001", "E6", "100.00", "1.000"),
    ]


def headers():
    prior1, prior2 = dt.date(2023, 1, 15), dt.date(2023, 2, 10)
    return [
        _header("ITA", JUNE, "0001", "T1", card="C1"),
        _header("ITA", JUNE, "0001", "T2", card="-1"),
        _header("ITA", JUNE, "0001", "T3", card="C3"),
        _header("ITA", JUNE, "0002", "T4", card="C2"),
        _header("ITA", JUNE, "9001", "T5", card="C2", activity="ECM"),
        _header("ITA", JUNE, "9999", "T9", card="C1"),
        _header("ITA", prior1, "0001", "T7", card="C1"),
        _header("ITA", prior2, "0001", "T8", card="C5"),
        _header("ESP", JUNE, "0001", "E1", cust="K1", brand="Alcampo"),
        _header("ESP", JUNE, "0002", "E2", cust=None, brand="Alcampo"),
        _header("ESP", JUNE, "0001", "E3", cust="K2", brand=" supeco"),
        _header("ESP", JUNE, "0001", "E4", cust="K3", brand="SUPECO"),
        _header("ESP", JUNE, "0001", "E5", cust="K4", brand="alcampo", activity="ECM"),
    ]


def cards():
    issued = dt.date(2020, 1, 1)
    return [
        ("C1", "A1", "ITA", "ACTIVE", issued),
        ("C2", "A1", "ITA", "ACTIVE", issued),  # second card of household A1
        ("C3", "A3", "ITA", "ACTIVE", issued),
        ("C3", "A4", "ITA", "ACTIVE", issued),  # card listed with two households
        ("C5", "A5", "ITA", "ACTIVE", issued),
        ("-1", "-1", "ITA", "ACTIVE", issued),
    ]


def sites():
    return [
        ("0001", "ITA", "0001", "SHOP", "Roma"),
        ("0002", "ITA", "0002", "SHOP", "Milano"),
        ("9001", "ITA", "0001", "DRIVE", "Drive"),
        ("0001", "ESP", "0001", "SHOP", "Madrid"),
        ("0002", "ESP", "0002", "SHOP", "Sevilla"),
    ]


def stores():
    opened = dt.date(2000, 1, 1)
    return [
        ("0001", "ITA", "HYP", "Hyper", "Roma", opened),
        ("0002", "ITA", "CAC", "Cash", "Milano", opened),
        ("0001", "ESP", "SUP", "Super", "Madrid", opened),
        ("0002", "ESP", "SUP", None, "Sevilla", opened),
    ]


def repeated_header_lines():
    """The lines with one more sale, whose header is there twice and once more with another card."""
    return [*lines(), _line("ITA", JUNE, "0001", "R1", "8.00", "1.000", card="1")]


def repeated_headers():
    again = [_header("ITA", JUNE, "0001", "R1", card=c) for c in ("C1", "C1", "C5")]
    return [*headers(), *again]


def write(spark, folder: str, line_rows=None, header_rows=None) -> str:
    """Write the tiny tables as ``<folder>/<name>.parquet``; returns ``folder``."""
    tables = {
        "trx_line": (lines() if line_rows is None else line_rows, LINE_SCHEMA),
        "trx_header": (headers() if header_rows is None else header_rows, HEADER_SCHEMA),
        "loyalty_card": (cards(), CARD_SCHEMA),
        "site_dim": (sites(), SITE_SCHEMA),
        "store_dim": (stores(), STORE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
