"""Household analyses, rule comparisons and archive drift on made-up sales with hand-computed results."""

import datetime as dt

import pytest
import tiny

from retail_pulse.jobs import analysis
from retail_pulse.schemas import REPORT_SCHEMA


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    return tiny.write(spark, str(tmp_path_factory.mktemp("tiny")))


def test_revenue_of_retention_classes(spark, tiny_dir):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in analysis.retention_revenue_bridge(spark, tiny_dir).collect()}
    assert found == {
        ("IT", "Hyper", "stable"): (1, 1.0, 20.0), ("IT", "Hyper", "gained"): (2, 0.0, 14.0), ("IT", "Hyper", "lost"): (1, 1.0, 0.0),
        ("IT", "E-commerce", "gained"): (1, 0.0, 30.0),
        ("IT", "Total Group", "stable"): (1, 1.0, 50.0), ("IT", "Total Group", "gained"): (2, 0.0, 14.0),
        ("IT", "Total Group", "lost"): (1, 1.0, 0.0),
        ("SP", "Super", "gained"): (2, 0.0, 16.0), ("SP", "Total Group", "gained"): (2, 0.0, 16.0),
    }


def test_cohorts(spark, tiny_dir):
    january, february, june = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2024, 6, 1)
    assert {tuple(r) for r in analysis.household_cohort_retention(spark, tiny_dir).collect()} == {
        ("IT", january, 0, 1, 1, 1.0, 1.0), ("IT", january, 17, 1, 1, 1.0, 50.0), ("IT", february, 0, 1, 1, 1.0, 1.0),
        ("IT", june, 0, 2, 2, 1.0, 14.0), ("SP", june, 0, 2, 2, 1.0, 16.0),
    }


def test_ecommerce_rule_sets(spark, tiny_dir):
    found = {r.rule_set: (r.revenue, r.ecommerce_revenue, r.transactions, r.households, r.gained)
             for r in analysis.ecommerce_rule_impact(spark, tiny_dir, "2024-05-01", "2024-06-01").collect()}
    assert found == {"none": (120.0, 100.0, 4, 3, 3), "brand": (20.0, None, 3, 2, 2), "channel": (120.0, 100.0, 4, 3, 3)}
