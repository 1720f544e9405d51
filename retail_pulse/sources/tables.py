"""Reading the sales sources and the report's operational tables.

Tables are read from a folder of Parquet datasets (``<folder>/<name>.parquet``)
or from catalog tables.  Readers select only the columns a job needs, so
Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import NUMERIC_COLUMNS, REQUIRED_COLUMNS, SOURCE_SCHEMAS

SALES_TABLES = ["trx_line", "trx_header", "loyalty_card", "site_dim", "store_dim"]


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``name`` from a folder of Parquet datasets or, for ``catalog:<db>``, a catalog."""
    if location.startswith("catalog:"):
        database = location[len("catalog:"):]
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def as_declared(df: DataFrame, table: str) -> DataFrame:
    """The table under its declared column names and types; other columns keep their own.

    Numbers may differ in width and are cast. Any other difference in type, or a missing column that the
    report needs, is an error.
    """
    columns = {f.name.lower(): f for f in df.schema.fields}
    found = []
    for declared in SOURCE_SCHEMAS[table].fields:
        own = columns.pop(declared.name, None)
        if own is None:
            if declared.name in REQUIRED_COLUMNS[table]:
                raise ValueError(f"{table} lacks required columns {[declared.name]}")
            continue
        numbers = isinstance(own.dataType, T.NumericType) and isinstance(declared.dataType, T.NumericType)
        if own.dataType != declared.dataType and not numbers:
            raise TypeError(f"{table}.{own.name} is {own.dataType.simpleString()}, not {declared.dataType.simpleString()}")
        column = F.col(own.name) if own.dataType == declared.dataType else F.col(own.name).cast(declared.dataType)
        found.append(column.alias(declared.name))
    return df.select(*found, *[F.col(f.name) for f in columns.values()])


@dataclass(frozen=True)
class SalesSources:
    """The five sales sources of the report."""

    line: DataFrame
    header: DataFrame
    card: DataFrame
    site: DataFrame
    store: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "SalesSources":
        """The sources with their declared columns; a missing or wrongly typed one fails here, before any job runs."""
        t = {name: as_declared(read_table(spark, location, name), name) for name in SALES_TABLES}
        return cls(t["trx_line"], t["trx_header"], t["loyalty_card"], t["site_dim"], t["store_dim"])

    def as_dict(self) -> dict[str, DataFrame]:
        return dict(zip(SALES_TABLES, [self.line, self.header, self.card, self.site, self.store]))


def _find_column(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def check_sources(sources: SalesSources) -> None:
    """Fail when a required column is missing or a measure column is not numeric."""
    for table, df in sources.as_dict().items():
        missing = [c for c in REQUIRED_COLUMNS[table] if _find_column(df, c) is None]
        if missing:
            raise ValueError(f"{table} lacks required columns {missing}")
        types = {f.name.lower(): f.dataType for f in df.schema.fields}
        for c in NUMERIC_COLUMNS.get(table, []):
            if not isinstance(types[c.lower()], T.NumericType):
                raise TypeError(f"{table}.{c} is {types[c.lower()].simpleString()}, not numeric")


def source_scan(sources: SalesSources) -> DataFrame:
    """One row per (table, required column): presence, table rows and NULL count.

    Each table is scanned once with one aggregate holding all its NULL counts.
    """
    check_sources(sources)
    parts = []
    for table, df in sources.as_dict().items():
        cols = REQUIRED_COLUMNS[table]
        actual = [_find_column(df, c) for c in cols]
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(a).isNull()).alias(f"n{i}") for i, a in enumerate(actual)],
        )
        stacked = agg.select(
            F.explode(
                F.array(*[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                    for i, c in enumerate(cols)
                ])
            ).alias("c"),
            "rows",
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                F.col("c.column_name").alias("column_name"),
                F.lit(True).alias("present"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col("c.nulls").cast("bigint").alias("nulls"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Revenue per site for one month and country, with typed named parameters.
SITE_REVENUE_SQL = """
SELECT site_key,
       CAST(SUM(sal_amt_wtax * euro_rate) AS DOUBLE) AS revenue,
       COUNT(*) AS lines
FROM IDENTIFIER(:line_table)
WHERE date_key >= :month
  AND date_key < add_months(:month, 1)
  AND country_key = :country
GROUP BY site_key
"""


def parameterized_query(spark: SparkSession, sql: str, params: dict) -> DataFrame:
    """Run ``sql`` with named parameters bound as typed literals, never spliced as text."""
    return spark.sql(sql, args=params)
