"""Daily spending archives: positional layout, strict dates, keyed catch-up with restarts."""

import datetime as dt
import os
import tempfile
import zipfile

from procurisk import schemas
from procurisk.sources import spending


def _archive(folder, day, rows):
    cols = spending.SETTLEMENT_COLUMNS
    header = ";".join(f"Coluna {i}" for i in range(len(cols)))
    lines = [header]
    for code, date in rows:
        values = ["x"] * len(cols)
        values[0], values[2] = code, date
        lines.append(";".join(values))
    with zipfile.ZipFile(os.path.join(folder, f"{day}.zip"), "w") as zf:
        zf.writestr(f"{day}_Despesas_Liquidacao.csv", "\n".join(lines).encode("iso-8859-1"))


def test_one_batch_and_many_give_the_same_entries(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/in")
    _archive(f"{root}/in", "20240102", [("L1", "02/01/2024"), ("L2", "02/01/2024")])
    _archive(f"{root}/in", "20240103", [("L2", "03/01/2024"), ("L3", "03/01/2024")])
    spending.run_spending_catch_up(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt", "liquidacao")
    rows = spending.read_entries(spark, f"{root}/out", "liquidacao").collect()
    assert sorted((r.codigo_liquidacao, r.data_emissao.day) for r in rows) == [("L1", 2), ("L2", 2), ("L3", 3)]


def test_collected_files_in_one_batch_or_many(spark):
    """Made-up files of three days; an entry that comes again keeps its first values."""
    def record(code, value):
        fields = ["x"] * len(spending.PAYMENT_COLUMNS)
        fields[0], fields[2], fields[31:34] = code, "05/01/2024", [value, value, "1"]
        return ";".join(f'"{f}"' for f in fields)

    root = tempfile.mkdtemp(prefix="run-")
    days = [[("P1", "1,5"), ("P2", "2"), ("P2", "2")], [("P2", "9"), ("P3", "3")], [("P1", "8"), ("P4", "4"), ("P3", "7")]]
    files = [
        (n, dt.date(2024, 1, n + 5), "pagamento", "", "\n".join(record(*r) for r in rows)) for n, rows in enumerate(days)
    ]
    tables = []
    for cuts in ([3], [1, 2], [1, 1, 1]):
        run, at = f"{root}/{len(tables)}", 0
        for n, size in enumerate(cuts):
            spark.createDataFrame(files[at : at + size], schemas.COLETA).coalesce(1).write.parquet(f"{run}/in/{n}")
            at += size
            spending.run_collected_catch_up(spark, f"{run}/in/*", f"{run}/out", f"{run}/checkpoint", "pagamento")
        got = spending.read_entries(spark, f"{run}/out", "pagamento")
        tables.append(sorted((r.codigo_pagamento, r.valor_original_do_pagamento) for r in got.collect()))
    assert tables[0] == [("P1", 1.5), ("P2", 2.0), ("P2", 2.0), ("P3", 3.0), ("P4", 4.0)]
    assert tables[1] == tables[0] and tables[2] == tables[0]


def test_a_batch_reads_only_its_own_parts_of_the_key_index(spark):
    root = tempfile.mkdtemp(prefix="run-")
    row = dict.fromkeys(spending.SETTLEMENT_COLUMNS, "x") | {"data_emissao": "05/01/2024", "arquivo": "a"}
    for batch, codes in enumerate([[f"L{n}" for n in range(300)], ["L7", "new"], ["L7", "new"]]):
        raw = spark.createDataFrame([row | {"codigo_liquidacao": c} for c in codes])
        spending.load_entries(raw, "arquivo", batch, "liquidacao", root)
    assert spending.read_entries(spark, root, "liquidacao").count() == 301
    keys = spending._earlier_keys(spark, f"{root}/chaves", "codigo_liquidacao", 2, [3])
    assert 0 < len(keys.inputFiles()) and "PartitionFilters: [isnotnull(lote_carga" in keys._jdf.queryExecution().toString()
    assert 0 < keys.count() < 30
