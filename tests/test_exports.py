"""Export slices as files; the records are made up."""

import glob
import tempfile

from procurisk.operators.exports import export_slices
from procurisk.plans import feed_jobs


def test_each_slice_is_one_file_with_exactly_its_rows(spark):
    # SP is larger than a slice and so is its city A, whose agency x must be split further.
    sizes = {("SP", "A", "x"): 11, ("SP", "A", "y"): 2, ("SP", "B", "x"): 3, ("RJ", "C", "x"): 4, (None, None, "x"): 3, (None, "D", None): 3}
    rows = [(f"{n:03d}", *place) for n, place in enumerate(p for p, size in sizes.items() for _ in range(size))]
    records = spark.createDataFrame(rows, "id string, uf string, cidade string, orgao string").repartition(4)
    target = f"{tempfile.mkdtemp(prefix='run-')}/out"
    slices = export_slices(records, ["uf", "cidade", "orgao"], "id", target, cap=4).collect()
    found = []
    for s in slices:
        [path] = glob.glob(f"{target}/fatia={s.fatia}/*.csv")
        with open(path) as fh:
            lines = [line.rstrip("\n").split(",") for line in fh][1:]
        assert len(lines) == s.n <= 4
        for field, value in enumerate([s.uf, s.cidade, s.orgao], 1):
            assert value is None or {line[field] for line in lines} == {value}
        found += [line[0] for line in lines]
    assert sorted(found) == [r[0] for r in rows]
    assert len(glob.glob(f"{target}/fatia=*")) == len(slices)


def test_warrant_files_hold_every_warrant(spark, sf01):
    files = feed_jobs.warrant_export_files_job(spark, sf01).collect()
    assert files and all(r.linhas_no_arquivo == r.n for r in files)
    assert sum(r.n for r in files) == feed_jobs.warrant_refresh_job(spark, sf01).count()
