"""Reading zipped Latin-1 CSV exports (archives made up for the test)."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest

from grantlens.plans import loading
from grantlens.sources.archives import read_archives


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text.encode("latin-1"))


@pytest.fixture(scope="module")
def archive_dir():
    folder = tempfile.mkdtemp(prefix="grantlens-archives-")
    cols = [c.upper() for c in loading.AWARD_FIELDS]
    header = ",".join(cols)

    def row(**values):
        cells = [""] * len(cols)
        for k, v in values.items():
            cells[cols.index(k.upper())] = v
        return ",".join(cells)

    first = "\r\n".join([header,
                         row(application_id="1", fy="2010", project_title='"Caf\xe9, ""quoted"" title"'),
                         row(application_id="2", fy="2010", project_title='"two\r\nlines"'), ""])
    reordered = list(reversed(cols)) + ["EXTRA"]
    cells = {"APPLICATION_ID": "3", "FY": "2011", "EXTRA": "x"}
    second = "\r\n".join([",".join(reordered), ",".join(cells.get(c, "") for c in reordered), ""])
    _zip(os.path.join(folder, "prj_fy2010.zip"), {"a.csv": first, "b.csv": second})
    _zip(os.path.join(folder, "prj_upd_w01.zip"), {"a.csv": "\r\n".join([header, row(application_id="1", fy="2012"),
                                                                        ""])})
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an archive")
    return folder


def test_archive_rows_and_positions(spark, archive_dir):
    rows = read_archives(spark, archive_dir, loading.AWARD_FIELDS)
    got = {(r["archive"], r["member"], r["row_no"]): r for r in rows.collect()}
    assert sorted(got) == [("prj_fy2010.zip", "a.csv", 1), ("prj_fy2010.zip", "a.csv", 2),
                           ("prj_fy2010.zip", "b.csv", 1), ("prj_upd_w01.zip", "a.csv", 1)]
    assert got[("prj_fy2010.zip", "a.csv", 1)]["project_title"] == 'Café, "quoted" title'
    assert got[("prj_fy2010.zip", "a.csv", 2)]["project_title"] == "two\r\nlines"
    assert got[("prj_fy2010.zip", "a.csv", 1)]["activity"] == ""
    assert rows.rdd.getNumPartitions() == 3
    assert {r["archive"] for r in read_archives(spark, archive_dir, ["FY"], "prj_u*", "fy").collect()} == {"prj_upd_w01.zip"}
    awards = {r["application_id"]: r["fy"] for r in loading.load_awards(rows).collect()}
    assert awards == {1: 2012, 2: 2010, 3: 2011}
