"""Column names and schemas shared by the sources, the report and the sinks."""

from __future__ import annotations

from pyspark.sql import types as T

# The six columns that identify a transaction in both the line and header tables.
TRX_KEY = ["country_key", "date_key", "site_key", "trx_key", "trx_type", "rec_src"]

LINE_COLUMNS = TRX_KEY + [
    "line_num", "item_key", "sal_amt_wtax", "euro_rate", "sal_unit_qty",
    "card_flag", "promo_flag", "load_ts",
]

HEADER_ATTRIBUTES = [
    "activity_type", "card_key", "cust_id", "business_brand",
    "delivery_channel", "business_service",
]

_TYPED_COLUMNS = {
    "date_key": T.DateType(), "issued_on": T.DateType(), "opened_on": T.DateType(), "load_ts": T.TimestampType(), "line_num": T.IntegerType(),
    "sal_amt_wtax": T.DecimalType(18, 2), "euro_rate": T.DecimalType(12, 6), "sal_unit_qty": T.DecimalType(12, 3),
}

# The sales sources' columns and types; columns without a type of their own are strings.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    name: T.StructType([T.StructField(c, _TYPED_COLUMNS.get(c, T.StringType())) for c in columns])
    for name, columns in {
        "trx_line": LINE_COLUMNS,
        "trx_header": [*TRX_KEY, *HEADER_ATTRIBUTES, "load_ts"],
        "loyalty_card": ["card_key", "account_key", "country_key", "card_status", "issued_on"],
        "site_dim": ["site_key", "country_key", "main_site_key", "site_type", "site_name"],
        "store_dim": ["store_key", "country_key", "chain_type_key", "chain_type_desc", "store_name", "opened_on"],
    }.items()
}

# Columns the report reads from each source; checked by the source scan.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "trx_line": TRX_KEY + ["sal_amt_wtax", "euro_rate", "sal_unit_qty", "card_flag", "promo_flag"],
    "trx_header": TRX_KEY + ["activity_type", "card_key", "cust_id", "business_brand"],
    "loyalty_card": ["card_key", "account_key"],
    "site_dim": ["site_key", "country_key", "main_site_key"],
    "store_dim": ["store_key", "country_key", "chain_type_key", "chain_type_desc"],
}

# Measure columns that must be numeric for the report to be computed.
NUMERIC_COLUMNS: dict[str, list[str]] = {
    "trx_line": ["sal_amt_wtax", "euro_rate", "sal_unit_qty"],
}

TOTAL_LABEL = "Total Group"
ECOMMERCE_LABEL = "E-commerce"

# The monthly report: 23 nullable columns in this order, with a description each.
REPORT_FIELDS: list[tuple[str, T.DataType, str]] = [
    ("Mois", T.DateType(), "Report month, first day"),
    ("Country", T.StringType(), "Report country code"),
    ("Enseigne", T.StringType(), "Store chain, E-commerce or Total Group"),
    ("CA_Tous_Clients", T.DoubleType(), "Revenue in euro, all customers"),
    ("CA_Tous_Clients_local", T.DoubleType(), "Revenue in local currency, all customers"),
    ("CA_Porteurs", T.DoubleType(), "Revenue in euro, cardholders"),
    ("CA_Porteurs_local", T.DoubleType(), "Revenue in local currency, cardholders"),
    ("Taux_CA_encarte", T.DoubleType(), "Cardholder share of revenue"),
    ("Nb_transactions_Tous_Clients", T.LongType(), "Transactions, all customers"),
    ("Nb_transactions_porteurs", T.LongType(), "Transactions, cardholders"),
    ("Taux_transactions_encartees", T.DoubleType(), "Cardholder share of transactions"),
    ("Nb_foyers", T.LongType(), "Distinct households"),
    ("Frequence_porteurs", T.DoubleType(), "Cardholder transactions per household"),
    ("Panier_moyen_Porteurs", T.DoubleType(), "Average cardholder basket"),
    ("nb_articles", T.LongType(), "Articles sold"),
    ("nb_articles_porteur", T.LongType(), "Articles sold to cardholders"),
    ("Families", T.LongType(), "Families (not computed)"),
    ("Seniors", T.LongType(), "Seniors (not computed)"),
    ("CA_promo", T.DoubleType(), "Promotional revenue in euro"),
    ("CA_promo_local", T.DoubleType(), "Promotional revenue in local currency"),
    ("nb_foyers_constants", T.LongType(), "Households active in both 12-month windows"),
    ("nb_foyers_gagnes", T.LongType(), "Households gained over the prior window"),
    ("nb_foyers_perdus", T.LongType(), "Households lost since the prior window"),
]

REPORT_COLUMNS = [name for name, _, _ in REPORT_FIELDS]

REPORT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True, {"comment": doc}) for name, dtype, doc in REPORT_FIELDS]
)

REPORT_PARTITION_COLUMNS = ["Mois", "Country"]
