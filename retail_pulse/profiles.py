"""Country rules as data.

A :class:`CountryProfile` says how one source country is reported: which
stores and transactions are excluded, how a sale is recognised as carded, and
who the member (household) behind a sale is.  The report plan turns the
profiles into Spark ``Column`` expressions keyed on the line's country, so any
number of countries are reported in one plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

CARD_IDENTITY = "card"          # member = loyalty card household, carded = line card flag
CUSTOMER_IDENTITY = "customer"  # member = header customer id, carded = customer id present

# Loyalty card key used for anonymous sales.
SENTINEL_CARD = "-1"

# Shipped country code mapping, source code to report code.
DEFAULT_COUNTRY_MAPPING = {"ITA": "IT", "ESP": "SP"}


@dataclass(frozen=True)
class CountryProfile:
    """Report rules of one source country.

    ``excluded_chain_types`` is ``None`` when the chain name is not tested at all;
    a tuple (even empty) drops listed chain names and stores without a chain name.
    ``excluded_brands`` are compared lower-cased; an empty tuple means no test.
    ``ecommerce_rules`` are AND-sets of header ``column = value`` tests applied to
    ``ECM`` transactions; empty rules are skipped.
    """

    code: str
    output_code: str
    identity: str
    excluded_chain_keys: tuple[str, ...] = ("CAC",)
    excluded_chain_types: tuple[str, ...] | None = None
    excluded_brands: tuple[str, ...] = ()
    ecommerce_rules: tuple[tuple[tuple[str, str], ...], ...] = ()
    reads_cards: bool = field(init=False)

    def __post_init__(self) -> None:
        if self.identity not in (CARD_IDENTITY, CUSTOMER_IDENTITY):
            raise ValueError(f"unknown identity rule {self.identity!r}")
        object.__setattr__(self, "reads_cards", self.identity == CARD_IDENTITY)

    # -- expressions over enriched rows ------------------------------------------------
    def chain_keep(self) -> Column:
        """TRUE for rows whose store passes the chain-key and chain-name rules."""
        key = F.col("chain_type_key")
        keep = key.isNotNull()
        if self.excluded_chain_keys:
            keep = keep & ~key.isin(list(self.excluded_chain_keys))
        if self.excluded_chain_types is not None:
            desc = F.col("chain_type_desc")
            keep = keep & desc.isNotNull()
            if self.excluded_chain_types:
                keep = keep & ~desc.isin(list(self.excluded_chain_types))
        return keep

    def header_keep(self) -> Column:
        """Brand and e-commerce rules; NULL tests drop the row (three-valued logic)."""
        keep = F.lit(True)
        if self.excluded_brands:
            keep = keep & ~F.lower(F.col("business_brand")).isin(
                [b.lower() for b in self.excluded_brands]
            )
        rules = [r for r in self.ecommerce_rules if r]
        if rules:
            tests = [
                reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in rule])
                for rule in rules
            ]
            keep = keep & ~((F.col("activity_type") == F.lit("ECM")) & reduce(or_, tests))
        return keep

    def rule_columns(self) -> set[str]:
        return {c for rule in self.ecommerce_rules for c, _ in rule}


ITALY = CountryProfile(
    code="ITA",
    output_code="IT",
    identity=CARD_IDENTITY,
    excluded_chain_types=("SUPECO", "Galerie", "AUTRES"),
)

SPAIN = CountryProfile(
    code="ESP",
    output_code="SP",
    identity=CUSTOMER_IDENTITY,
    excluded_brands=("supeco",),
    ecommerce_rules=((("business_brand", "alcampo"), ("activity_type", "ECM")),),
)

# Alternative Spanish e-commerce rules: pickup orders and non-food home delivery.
SPAIN_CHANNEL_RULES = (
    (("delivery_channel", "PICKUP_STORE"),),
    (("business_service", "Home Delivery Non Food"),),
)

_REGISTRY: dict[str, CountryProfile] = {ITALY.code: ITALY, SPAIN.code: SPAIN}


def register(profile: CountryProfile) -> None:
    """Add or replace the rules of a country."""
    _REGISTRY[profile.code] = profile


def profile_for(code: str) -> CountryProfile:
    try:
        return _REGISTRY[code]
    except KeyError:
        raise ValueError(f"country {code!r} has no report rules") from None


def resolve_profiles(
    countries: Iterable[str] | None = None,
    profiles: Mapping[str, CountryProfile] | None = None,
) -> list[CountryProfile]:
    """Profiles of the requested countries, each once, in request order.

    Unknown countries and an empty request are rejected before any data is read.
    """
    registry = dict(_REGISTRY if profiles is None else profiles)
    requested = list(countries) if countries is not None else ["ITA", "ESP"]
    if not requested:
        raise ValueError("no country requested")
    seen: list[str] = []
    for code in requested:
        if code not in registry:
            raise ValueError(f"country {code!r} has no report rules")
        if code not in seen:
            seen.append(code)
    return [registry[c] for c in seen]


def by_country(profiles: Iterable[CountryProfile], make, otherwise=None) -> Column:
    """``CASE country_key WHEN p.code THEN make(p) ... END`` over the profiles."""
    expr = None
    for p in profiles:
        cond = F.col("country_key") == F.lit(p.code)
        expr = F.when(cond, make(p)) if expr is None else expr.when(cond, make(p))
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(otherwise) if otherwise is not None else expr


def country_recode(column: Column, mapping: Mapping[str, str] | None = None) -> Column:
    """Map source country codes to report codes; unmapped codes pass through."""
    mapping = DEFAULT_COUNTRY_MAPPING if mapping is None else mapping
    expr = None
    for source, target in mapping.items():
        cond = column == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return column if expr is None else expr.otherwise(column)
