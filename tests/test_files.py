"""Round trips through the original file formats: workbooks, zipped CSV
indicator tables and the survey's CSV files."""

import csv
import io
import math
import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from flowpanel.sources import files, tables

WORKBOOK_XML = (
    '<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
    '<sheet name="Matrix" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>'
)
RELS_XML = (
    '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/>'
    '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
)
NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def col_letters(n):
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def write_workbook(path, grid, shared=()):
    """Write a minimal .xlsx whose first sheet holds ``grid`` {(row, col): cell}.

    A cell is ("s", index) for a shared string, ("n", text) for a number,
    ("f", text) for a formula with a cached value, or a plain string (inline).
    """
    rows = {}
    for (r, c), v in sorted(grid.items()):
        rows.setdefault(r, []).append((c, v))
    body = []
    for r, cells in sorted(rows.items()):
        parts = []
        for c, v in cells:
            ref = f"{col_letters(c)}{r}"
            if isinstance(v, tuple) and v[0] == "s":
                parts.append(f'<c r="{ref}" t="s"><v>{v[1]}</v></c>')
            elif isinstance(v, tuple) and v[0] == "n":
                parts.append(f'<c r="{ref}"><v>{v[1]}</v></c>')
            elif isinstance(v, tuple) and v[0] == "f":
                parts.append(f'<c r="{ref}"><f>SUM(A1:A2)</f><v>{v[1]}</v></c>')
            else:
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
        body.append(f'<row r="{r}">{"".join(parts)}</row>')
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    strings = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK_XML)
        z.writestr("xl/_rels/workbook.xml.rels", RELS_XML)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {NS}><sheetData/></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{strings}</sst>')


def test_sheet_cells_kinds(spark, scratch):
    path = os.path.join(scratch, "bilateralremittancematrix2017Apr2018.xlsx")
    write_workbook(path, {
        (1, 1): "Bilateral remittance estimates",
        (2, 1): "Remittance-sending country", (2, 2): "Sending country code",
        (2, 3): ("s", 0), (2, 28): "Uganda ",
        (3, 1): "Kenya", (3, 2): "KEN", (3, 3): ("n", "12.5"), (3, 28): "-",
        (4, 1): "World", (4, 2): "WLD", (4, 3): ("f", "99"),
        (5, 1): "Note: estimates",
    }, shared=["Congo, Dem. Rep."])
    got = sorted(tuple(r) for r in files.read_workbooks(spark, path).collect())
    name = "bilateralremittancematrix2017Apr2018.xlsx"
    assert got == sorted([
        (name, 3, 3, "Kenya", "KEN", "Congo, Dem. Rep.", "12.5"),
        (name, 3, 28, "Kenya", "KEN", "Uganda ", "-"),
        (name, 4, 3, "World", "WLD", "Congo, Dem. Rep.", "99"),
        (name, 4, 28, "World", "WLD", "Uganda ", None),
        (name, 5, 3, "Note: estimates", None, "Congo, Dem. Rep.", None),
        (name, 5, 28, "Note: estimates", None, "Uganda ", None),
    ])


def test_workbooks_round_trip_matrix_cells(spark, data_root, scratch):
    cells = tables.matrix_cells(spark, os.path.join(data_root, "sf0.001"))
    rows = cells.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    paths = []
    for name, file_rows in by_file.items():
        grid = {(1, 1): "title", (2, 1): "Remittance-sending country", (2, 2): "Sending country code"}
        for r in file_rows:
            grid[(2, r["sheet_col"])] = r["receiver_header"]
            grid[(r["sheet_row"], 1)] = r["sender_name"]
            if r["sender_code"] is not None:
                grid[(r["sheet_row"], 2)] = r["sender_code"]
            if r["cell_text"] is not None:
                grid[(r["sheet_row"], r["sheet_col"])] = r["cell_text"]
        path = os.path.join(scratch, name)
        write_workbook(path, grid)
        paths.append(path)
    back = files.read_workbooks(spark, paths)
    assert back.columns == cells.columns
    assert diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in rows]) is None


def test_indicator_archives_round_trip(spark, data_root, scratch):
    source = tables.indicator_rows(spark, os.path.join(data_root, "sf0.001"))
    rows = source.collect()
    years = [c for c in source.columns if c.startswith("yr_")]
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(["Country Name", "Country Code", "Indicator Name", "Indicator Code", *[y[3:] for y in years], ""])
    for r in rows:
        writer.writerow([r["country_name"], r["country_code"], r["indicator_name"], r["indicator_code"],
                         *["" if r[y] is None else repr(r[y]) for y in years], ""])
    path = os.path.join(scratch, "indicators_csv.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("indicators.csv", buffer.getvalue())
    back = files.read_indicator_archives(spark, path)
    assert back.columns == source.columns
    assert diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in rows], rel=1e-15) is None


ORIGINAL_HEADERS = {
    "payment_instrument": "payment instrument", "access_point": "access point", "speed_actual": "speed actual",
    "cc2_lcu_amount": "cc2 lcu amount", "cc2_denomination_amount": "cc2 denomination amount",
    "cc2_lcu_code": "cc2 lcu code", "cc2_lcu_fee": "cc2 lcu fee", "cc2_lcu_fx_rate": "cc2 lcu fx rate",
    "cc2_fx_margin": "cc2 fx margin", "cc2_total_cost_pct": "cc2 total cost %",
    "inter_lcu_bank_fx": "inter lcu bank fx", "receiving_network_coverage": "receiving network coverage",
    "pickup_method": "pickup method",
}


def test_survey_csv_round_trip(spark, data_root, scratch):
    quotes = tables.price_quotes(spark, os.path.join(data_root, "sf0.001"))
    content = [c for c in quotes.columns if c not in ("line_no", "file_name")]
    rows = quotes.orderBy("file_name", "line_no").collect()
    paths = []
    for i, name in enumerate(sorted({r["file_name"] for r in rows})):
        order = content if i == 0 else list(reversed(content))
        path = os.path.join(scratch, name)
        with open(path, "w", newline="") as f:
            writer = csv.writer(f)
            writer.writerow([ORIGINAL_HEADERS.get(c, c) for c in order])
            for r in rows:
                if r["file_name"] == name:
                    writer.writerow(["" if r[c] is None else (repr(r[c]) if isinstance(r[c], float) else r[c]) for c in order])
        paths.append(path)
    back = files.read_survey_csv(spark, paths)
    assert back.columns == quotes.columns
    got = back.orderBy("file_name", "line_no").collect()
    assert len(got) == len(rows)

    def clean(r):
        values = [r[c].strip(" ") if isinstance(r[c], str) else r[c] for c in content]
        return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in values)

    assert len({r["line_no"] for r in got}) == len(got)
    assert all(v == v.strip(" ") for r in got for v in r if isinstance(v, str))

    expected_text = {(r["file_name"], clean(r)) for r in rows}
    assert {(r["file_name"], clean(r)) for r in got} <= expected_text
    # File order survives: same content sequence per file.
    for name in {r["file_name"] for r in rows}:
        a = [clean(r) for r in rows if r["file_name"] == name]
        b = [clean(r) for r in got if r["file_name"] == name]
        assert [x[:3] for x in a] == [x[:3] for x in b]


def test_rows_with_line_breaks_are_read_in_splits(spark, scratch):
    path = os.path.join(scratch, "survey.csv")
    texts = ["plain", 'said "yes", then', "one\ntwo", "a\r\nb", "\n\n" + "long\n" * 300 + "end", '"', "last\n"]
    rows = [[str(i), f"{i} {texts[i % len(texts)]}", "x"] for i in range(700)]
    with open(path, "w", newline="") as f:
        f.write("\r\n")
        writer = csv.writer(f)
        writer.writerows([["cc2 lcu code", "firm name", "corridor"], *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        back = files.read_survey_csv(spark, [path], line_breaks=True)
        found = back.orderBy("line_no").select("cc2_lcu_code", "firm_name", "corridor").collect()
        splits = back.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [list(r) for r in found] == rows
    assert splits > 10
