"""Streams equal their batch aggregation, survive a restart and ignore a replayed batch."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from procurisk import schemas
from procurisk.plans import stream_jobs
from procurisk.streaming import streams
from tests.oracle import assert_matches_sql, assert_same

STREAM_JOBS = {
    "bid_stream_supplier_totals": stream_jobs.bid_stream_supplier_totals_job,
    "benefit_monthly_stream": stream_jobs.benefit_monthly_stream_job,
    "company_register_stream": stream_jobs.company_register_stream_job,
    "bid_daily_catch_up": stream_jobs.bid_daily_catch_up_job,
    "bid_warehouse_append": stream_jobs.bid_warehouse_append_job,
    "partner_full_ids": stream_jobs.partner_full_ids_job,
    "warrant_detail_matching": stream_jobs.warrant_detail_matching_job,
}


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_equals_batch(spark, odd, name):
    assert_matches_sql(STREAM_JOBS[name](spark, odd), name, odd)


def _bid(i, day, supplier, valor, won=False, avoid=0, lot=1):
    return (i, 1, lot, supplier, 1.0, "UN", valor, valor, day, won, avoid)


# Small bid files: a repeated row, a null supplier, an invalid row, a late day.
FILES = [
    [_bid(1, dt.date(2020, 1, 1), 10, 5.0, True), _bid(1, dt.date(2020, 1, 1), 10, 5.0, True),
     _bid(2, dt.date(2020, 1, 1), None, 7.0)],
    [_bid(3, dt.date(2020, 1, 2), 10, None), _bid(4, dt.date(2020, 1, 2), 11, 2.5, avoid=3)],
    [_bid(5, dt.date(2019, 12, 31), 11, 4.0, True), _bid(6, dt.date(2020, 1, 3), 10, 1.0)],
]


def _stage(spark, folder, files, first=0):
    for n, rows in enumerate(files, start=first):
        spark.createDataFrame(rows, schemas.PROPOSTA).coalesce(1).write.parquet(f"{folder}/part{n}")


def _batch_totals(spark, files):
    rows = [r for f in files for r in f]
    return streams.bid_totals_updates(spark.createDataFrame(rows, schemas.PROPOSTA))


def test_bid_totals_resume_after_stop(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    _stage(spark, src, FILES[:2])
    streams.run_bid_totals(spark, f"{src}/*", out, ckpt, max_files=1)
    _stage(spark, src, FILES[2:], first=2)
    streams.run_bid_totals(spark, f"{src}/*", out, ckpt, max_files=1)
    expected = _batch_totals(spark, FILES).toPandas()
    assert_same(streams.read_bid_totals(spark, out), expected)


def test_daily_load_replay_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-")
    target = f"{root}/wh"
    rows = [r for f in FILES for r in f]
    batch = spark.createDataFrame(rows, schemas.PROPOSTA)
    streams.load_new_bids(spark, batch, 0, target)
    first = streams.read_warehouse_bids(spark, target).toPandas()
    streams.load_new_bids(spark, batch, 0, target)
    assert_same(streams.read_warehouse_bids(spark, target), first)
    # a later batch re-sending a loaded id inserts nothing
    streams.load_new_bids(spark, batch.where(F.col("id_proposta") == 6), 1, target)
    assert_same(streams.read_warehouse_bids(spark, target), first)
    assert len(first) == len(rows)


def test_first_day_rows_keeps_only_the_earliest_day(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    rows = [_bid(1, d2, 1, 1.0), _bid(1, d1, 1, 1.0), _bid(1, d1, 1, 1.0), _bid(None, d2, 1, 1.0)]
    got = streams.first_day_rows(spark.createDataFrame(rows, schemas.PROPOSTA)).collect()
    assert sorted((r.id_proposta or 0, r.data) for r in got) == [(0, d2), (1, d1), (1, d1)]


def test_register_stream_restart_lands_each_document_once(spark, odd):
    root = tempfile.mkdtemp(prefix="run-")
    src, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    raw = spark.read.parquet(os.path.join(odd, "empresa_documento.parquet"))
    a, b = raw.randomSplit([0.5, 0.5], seed=7)
    a.write.parquet(f"{src}/a")
    streams.run_register_tables(spark, f"{src}/*", out, ckpt)
    streams.run_register_tables(spark, f"{src}/*", out, ckpt)
    b.write.parquet(f"{src}/b")
    streams.run_register_tables(spark, f"{src}/*", out, ckpt)
    got = streams.read_register_table(spark, out, "empresa")
    assert got.count() == raw.count()
    assert streams.read_register_table(spark, out, "socio").count() == raw.select(
        F.explode(F.from_json("dados", "qsa array<string>").qsa)
    ).count()


def test_warrants_and_details_match_in_any_order(spark):
    """Made-up listings and details, arriving in different orders with restarts between."""
    def listing(n, day, *ids):
        return n, dt.date(2024, 1, day), "mandados", "u", str([{"id": i, "numeroProcesso": "p"} for i in ids]).replace("'", '"')

    lists = [listing(1, 1, 10, 11, 10), listing(2, 8, 10, 12), (3, dt.date(2024, 1, 9), "pep", "u", "[]"), listing(4, 2, 12)]
    details = [(10, '{"numeroPeca": " 7 "}'), (12, '{"numeroPeca": null}'), (99, '{"numeroPeca": "never listed"}')]
    want = [
        (10, dt.date(2024, 1, 1), dt.date(2024, 1, 8), 2, False, " 7 "),
        (11, dt.date(2024, 1, 1), dt.date(2024, 1, 1), 1, True, None),
        (12, dt.date(2024, 1, 2), dt.date(2024, 1, 8), 2, False, None),
    ]
    nothing = [([], []), ([], [])]
    for arrivals in ([(lists, []), ([], details)], [([], details), (lists, [])], [(lists[2:], details[1:]), (lists[:2], details[:1])]):
        root = tempfile.mkdtemp(prefix="run-")
        for n, batch in enumerate([*nothing[:1], *arrivals]):
            for name, rows in zip(("coleta", "mandado_detalhe"), batch):
                spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}/{n}")
            streams.run_warrant_matching(spark, f"{root}/coleta/*", f"{root}/mandado_detalhe/*", f"{root}/out", f"{root}/ckpt")
        assert sorted(map(tuple, streams.read_matched_warrants(spark, f"{root}/out").collect())) == want


def test_written_partners_keep_their_ids_when_the_register_changes(spark):
    root = tempfile.mkdtemp(prefix="run-")
    # Made-up people and partners; two share a name and the digits that masks leave.
    people = [("11122233344", "ANA"), ("99922233355", "ANA"), ("11144455566", "EVA")]

    def document(n, *partners):
        qsa = ", ".join(f'{{"nome_socio": "{name}", "cnpj_cpf_do_socio": "{cpf}"}}' for name, cpf in partners)
        rows = [(str(n), f'{{"qsa": [{qsa}]}}', dt.datetime(2024, 1, n))]
        spark.createDataFrame(rows, schemas.TABLES["empresa_documento"]).coalesce(1).write.parquet(f"{root}/in/{n}")

    def run(register):
        table = spark.createDataFrame(register, "cpf string, nome string")
        streams.run_partner_ids(spark, f"{root}/in/*", table, f"{root}/out", f"{root}/ckpt")
        rows = spark.read.parquet(f"{root}/out").collect()
        return sorted((r.cnpj[-1], r.nome_socio, r.documento_socio, r.n_pessoas) for r in rows)

    document(1, ("EVA", "***444555**"), ("ANA", "***222333**"), ("EVA", "***000000**"), ("FIRM", "11444555000199"))
    first = [
        ("1", "ANA", "11122233344", 2), ("1", "ANA", "99922233355", 2), ("1", "EVA", "***000000**", 0),
        ("1", "EVA", "11144455566", 1), ("1", "FIRM", "11444555000199", 0),
    ]
    assert run(people) == first
    document(2, ("EVA", "***444555**"))
    assert run([("77744455588", "EVA")]) == [*first, ("2", "EVA", "77744455588", 1)]
