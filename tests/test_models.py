"""Entity resolution against a brute-force union-find; the risk model on held-out payments."""

from __future__ import annotations

import os
import re

import pytest
from builders import supplier_row, tables

from ledgerloom.plans import jobs, risk
from ledgerloom.plans.diagnostics import supplier_entity_resolution
from ledgerloom.sources.tables import read_table, read_tables


def brute_force_clusters(rows):
    """Union-find over every pair of rows: the plain definition of the groups."""
    parent = {r["supplier_id"]: r["supplier_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def keys(r):
        out = set()
        if r["supplier_name"] is not None:
            out.add(("name", r["supplier_name"].strip().upper()))
        if r["supp_email"] is not None:
            out.add(("email", r["supp_email"].strip().lower()))
        for c in ("supp_mobile_number", "supp_phone_number"):
            digits = re.sub("[^0-9]", "", r[c] or "")
            if len(digits) >= 7:
                out.add(("number", digits))
        return out

    for a in rows:
        for b in rows:
            if keys(a) & keys(b):
                ra, rb = find(a["supplier_id"]), find(b["supplier_id"])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r["supplier_id"]), []).append(r["supplier_id"])
    return {sid: (min(g), len(g)) for g in groups.values() for sid in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_resolution_matches_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    suppliers = read_table(spark, data_dir, "supplier_data")
    got = {r["supplier_id"]: (r["cluster_id"], r["cluster_size"]) for r in supplier_entity_resolution(suppliers).collect()}
    assert got == brute_force_clusters(suppliers.collect())


def test_entity_resolution_follows_chains(spark):
    # made-up suppliers: 1-2 share an email, 2-3 a phone written differently, 4 stands alone
    t = tables(
        spark,
        suppliers=[
            supplier_row(1, name="ALPHA", email="a@x.test", mobile=None, phone=None),
            supplier_row(2, name="BETA", email=" A@X.test ", mobile=None, phone="212-3000"),
            supplier_row(3, name="GAMMA", email="g@x.test", mobile="2123000", phone=None),
            supplier_row(4, name="DELTA", email="d@x.test", mobile="123456", phone="123456"),
        ],
    )
    got = {r["supplier_id"]: (r["cluster_id"], r["cluster_size"]) for r in supplier_entity_resolution(t.supplier_data).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_pending_risk_beats_chance_on_held_out_payments(spark, sf001):
    scores, held_out = risk.pending_risk(read_tables(spark, sf001))
    auc = risk.evaluate(held_out)
    assert auc > 0.55
    assert scores.count() == scores.select("payment_id").distinct().count()
    bounds = scores.agg({"risk_score": "min"}).first()[0], scores.agg({"risk_score": "max"}).first()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_risk_job_scores_every_dated_payment(spark, sf0001):
    scores = jobs.pending_invoice_risk_job(spark, sf0001)
    payments = read_table(spark, sf0001, "invoice_payment").where("invoice_date IS NOT NULL")
    assert scores.count() == payments.count()


def test_risk_scores_read_written_facts(spark, sf0001):
    scores, _ = risk.pending_risk(read_tables(spark, sf0001))
    assert not any("invoice_payment.parquet" in path for path in scores.inputFiles())
