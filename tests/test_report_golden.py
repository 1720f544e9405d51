"""The monthly report on a tiny made-up dataset, against hand-computed values."""

import datetime as dt

import pytest
import tiny

from retail_pulse.jobs import analysis
from retail_pulse.plans.report import multi_country_report, report_for_months, store_level_report
from retail_pulse.sources.tables import SalesSources

M = dt.date(2024, 6, 1)


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    return tiny.write(spark, str(tmp_path_factory.mktemp("tiny")))


def _rows(spark, folder, country):
    df = report_for_months(SalesSources.load(spark, folder), [M], [country])
    return [r.asDict() for r in df.collect()]


def test_italy_by_hand(spark, tiny_dir):
    rows = {r["Enseigne"]: r for r in _rows(spark, tiny_dir, "ITA")}
    assert set(rows) == {"Hyper", "E-commerce", "Total Group"}
    hyper, ecom, total = rows["Hyper"], rows["E-commerce"], rows["Total Group"]
    # T1 (with its repeated line), T2, T3 doubled by its two households, T6 without header.
    assert hyper["CA_Tous_Clients"] == pytest.approx(57.0)
    assert hyper["CA_Porteurs"] == pytest.approx(37.0)
    assert hyper["CA_promo"] == pytest.approx(10.0)
    assert hyper["Nb_transactions_Tous_Clients"] == 3
    assert hyper["Nb_transactions_porteurs"] == 2
    assert hyper["Nb_foyers"] == 3
    assert hyper["nb_articles"] == 8  # 7.5 rounds half away from zero
    assert hyper["nb_articles_porteur"] == 6  # 5.5
    assert (hyper["nb_foyers_constants"], hyper["nb_foyers_gagnes"], hyper["nb_foyers_perdus"]) == (1, 2, 1)
    assert ecom["CA_Tous_Clients"] == pytest.approx(30.0)
    assert ecom["CA_promo"] is None
    assert ecom["Nb_foyers"] == 1
    assert (ecom["nb_foyers_constants"], ecom["nb_foyers_gagnes"], ecom["nb_foyers_perdus"]) == (None, 1, None)
    assert total["CA_Tous_Clients"] == pytest.approx(87.0)
    assert total["Nb_transactions_Tous_Clients"] == 4
    assert total["Nb_transactions_porteurs"] == 3
    assert total["Nb_foyers"] == 3
    assert total["nb_articles"] == 9  # 8.5
    assert total["nb_articles_porteur"] == 7  # 6.5
    assert (total["nb_foyers_constants"], total["nb_foyers_gagnes"], total["nb_foyers_perdus"]) == (1, 2, 1)
    assert total["Taux_CA_encarte"] == pytest.approx(67.0 / 87.0)
    assert total["Panier_moyen_Porteurs"] == pytest.approx(67.0 / 3)
    assert total["Frequence_porteurs"] == pytest.approx(1.0)
    for r in rows.values():
        assert r["Country"] == "IT" and r["Mois"] == M
        assert r["CA_Tous_Clients_local"] is None and r["Families"] is None and r["Seniors"] is None


def test_spain_by_hand(spark, tiny_dir):
    rows = _rows(spark, tiny_dir, "ESP")
    assert sorted(r["Enseigne"] for r in rows) == ["Super", "Total Group", "Total Group"]
    super_ = next(r for r in rows if r["Enseigne"] == "Super")
    totals = sorted((r for r in rows if r["Enseigne"] == "Total Group"), key=lambda r: r["CA_Tous_Clients"])
    unnamed, total = totals
    assert super_["CA_Tous_Clients"] == pytest.approx(16.0)  # E1 and ' supeco' E3 stay
    assert super_["Nb_foyers"] == 2
    assert (super_["nb_foyers_constants"], super_["nb_foyers_gagnes"], super_["nb_foyers_perdus"]) == (None, 2, None)
    assert unnamed["CA_Tous_Clients"] == pytest.approx(4.0)
    assert unnamed["CA_Porteurs"] is None
    assert unnamed["Nb_transactions_porteurs"] == 0
    assert total["CA_Tous_Clients"] == pytest.approx(20.0)
    assert total["Nb_transactions_Tous_Clients"] == 3
    # The anonymous NULL member qualifies as gained but is not counted.
    for r in (unnamed, total):
        assert (r["nb_foyers_constants"], r["nb_foyers_gagnes"], r["nb_foyers_perdus"]) == (None, 2, None)


def test_repeated_headers_multiply_sales_but_not_transactions(spark, tmp_path):
    folder = tiny.write(spark, str(tmp_path), tiny.repeated_header_lines(), tiny.repeated_headers())
    rows = {r["Enseigne"]: r for r in _rows(spark, folder, "ITA")}
    for chain, revenue, transactions in (("Hyper", 57.0, 3), ("Total Group", 87.0, 4)):
        assert rows[chain]["CA_Tous_Clients"] == pytest.approx(revenue + 3 * 8)
        assert rows[chain]["Nb_transactions_Tous_Clients"] == transactions + 1
        assert rows[chain]["Nb_foyers"] == 4  # the other card's household A5 as well


def test_stores_by_hand(spark, tiny_dir):
    rows = [r for r in store_level_report(SalesSources.load(spark, tiny_dir), M).collect() if r.level == "store"]
    found = {(r.Country, r.Enseigne, r.store_key): r for r in rows}
    assert len(found) == len(rows)
    assert {k: (r.chain_type_key, r.CA_Tous_Clients, r.Nb_foyers) for k, r in found.items()} == {
        ("IT", "Hyper", "0001"): ("HYP", 57.0, 3),
        ("IT", "E-commerce", "0001"): ("HYP", 30.0, 1),
        ("SP", "Super", "0001"): ("SUP", 16.0, 2),
        ("SP", "Total Group", "0002"): ("SUP", 4.0, 0),
    }
    hyper, unnamed = found["IT", "Hyper", "0001"], found["SP", "Total Group", "0002"]
    assert (hyper.nb_foyers_constants, hyper.nb_foyers_gagnes, hyper.nb_foyers_perdus) == (1, 2, 1)
    # Its only sale is anonymous: a gained member that is not counted.
    assert (unnamed.nb_foyers_constants, unnamed.nb_foyers_gagnes, unnamed.nb_foyers_perdus) == (None, 0, None)


def test_stores_add_up_to_their_chains(spark, sf001):
    sources = SalesSources.load(spark, sf001)
    rows = store_level_report(sources, M).collect()
    shared = [c for c in rows[0].__fields__ if c not in ("level", "store_key", "chain_type_key")]
    above = [tuple(r[c] for c in shared) for r in rows if r.level != "store"]
    report = [tuple(r[c] for c in shared) for r in multi_country_report(sources, M).collect()]
    assert sorted(above, key=repr) == sorted(report, key=repr)
    assert sorted(r.Country for r in rows if r.level == "total") == ["IT", "SP"]
    stores = {}
    for r in rows:
        if r.level == "store":
            stores.setdefault((r.Country, r.Enseigne), []).append(r)
    assert max(map(len, stores.values())) > 1
    chains = {(r.Country, r.Enseigne): r for r in rows if r.level == "chain"}
    assert stores.keys() == chains.keys()
    for key, chain in chains.items():
        own = stores[key]
        assert sum(r.CA_Tous_Clients or 0 for r in own) == pytest.approx(chain.CA_Tous_Clients)
        assert max(r.Nb_foyers for r in own) <= chain.Nb_foyers <= sum(r.Nb_foyers for r in own)


def test_repeats_raise_revenue(spark, tmp_path):
    folder = tiny.write(spark, str(tmp_path), tiny.repeated_header_lines(), tiny.repeated_headers())
    found = {(r.Country, r.Enseigne): r[3:] for r in analysis.repeat_inflation_report(spark, folder, M, M).collect()}
    # Hyper: one line is there twice, T3 has two households, R1 three headers.
    assert found == {
        ("IT", "Hyper"): (10, 6, 81.0, 53.0, pytest.approx(81 / 53)),
        ("IT", "E-commerce"): (1, 1, 30.0, 30.0, 1.0),
        ("IT", "Total Group"): (11, 7, 111.0, 83.0, pytest.approx(111 / 83)),
        ("SP", "Super"): (2, 2, 16.0, 16.0, 1.0),
        ("SP", None): (1, 1, 4.0, 4.0, 1.0),
        ("SP", "Total Group"): (3, 3, 20.0, 20.0, 1.0),
    }


def test_repeat_inflation_shows_the_reported_revenue(spark, sf001):
    reported = {(r.Country, r.Enseigne, r.CA_Tous_Clients) for r in multi_country_report(SalesSources.load(spark, sf001), M).collect()}
    found = analysis.repeat_inflation_report(spark, sf001, M, M).collect()
    assert {(r.Country, r.Enseigne or "Total Group", r.revenue) for r in found} == reported
    assert all(r.kept_rows >= r.distinct_lines for r in found) and any(r.inflation > 1 for r in found)


def test_unknown_country_is_rejected(spark, tiny_dir):
    with pytest.raises(ValueError):
        report_for_months(SalesSources.load(spark, tiny_dir), [M], ["FRA"])
    with pytest.raises(ValueError):
        report_for_months(SalesSources.load(spark, tiny_dir), [M], [])
