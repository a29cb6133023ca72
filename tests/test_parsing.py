"""Golden tests of the statement load on small, hand-written statement files.

All statement lines below are made up for the tests; they exercise padding,
quotes, short rows, odd numbers and odd dates.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql.utils import AnalysisException

from ledgerloom.plans import parsing
from tests.helpers import exports_frame, write_tables

HEADER = "date,value_date,type,credit,debit,balance,ref"

EDGE_LINES = [
    # (line, date, transaction_type, amount_received, amount_paid)
    (HEADER, "date", "type", 0.0, 0.0),
    ('04/03/21,,"AB""C fee",,20,,1004', "04/03/21", '"AB""C fee"', 0.0, 20.0),
    ('07/03/21,,"rent, March",4,9,,1007', "07/03/21", '"rent', 0.0, 4.0),
    ('08/03/21,,grouped,"1,250.50",,,1008', "08/03/21", "grouped", 0.0, 0.0),
    ("18/03/21,,slash\\,5,6,,1018", "18/03/21", "slash\\", 5.0, 6.0),
    (" 05/03/21 ,,\tpadded , 8.5 ,,,1005", "05/03/21", "padded", 8.5, 0.0),
    ("09/03/21,,three fields", "09/03/21", "three fields", 0.0, 0.0),
    ("10/03/21,,trailing,,,,", "10/03/21", "trailing", 0.0, 0.0),
    ("11/03/21,,,,3,,1011", "11/03/21", "", 0.0, 3.0),
    ("17/03/21,, ", "17/03/21", "", 0.0, 0.0),
    ("13/03/21,,wide,1,2,3,4,5,6", "13/03/21", "wide", 1.0, 2.0),
    (",,,,,,,x", "", "", 0.0, 0.0),
    ("02/03/21,,salary,2500,,2415.80,1002", "02/03/21", "salary", 2500.0, 0.0),
    ("06/03/21,,bad amounts,n/a,$5,,1006", "06/03/21", "bad amounts", 0.0, 0.0),
    ("14/03/21,,java forms,1.5d,0x1p3,,1014", "14/03/21", "java forms", 1.5, 8.0),
    ("15/03/21,,specials,NaN,-Infinity,,1015", "15/03/21", "specials", math.nan, -math.inf),
    ("16/03/21,,lookalikes,nan,inf,,1016", "16/03/21", "lookalikes", 0.0, 0.0),
    ("#not-a-date,,both,1e3,-2,,1012", "#not-a-date", "both", 1000.0, -2.0),
    ("03/03/21,01/03/21,דוגמה,,7,2408.80,1003", "03/03/21", "דוגמה", 0.0, 7.0),
    ("02/03/21,,duplicate,,42.10,,1001", "02/03/21", "duplicate", 0.0, 42.1),
    ("02/03/21,,duplicate,,42.10,,1001", "02/03/21", "duplicate", 0.0, 42.1),
    ("19/03/21,,underscore,1_000,\u22125,,1019", "19/03/21", "underscore", 0.0, 0.0),
    ("20/03/21,,signs,+3,.5,,1020", "20/03/21", "signs", 3.0, 0.5),
    ("21/03/21,,huge,1e999,5.,,1021", "21/03/21", "huge", math.inf, 5.0),
    ("22/03/21,,hex,0x10,2F,,1022", "22/03/21", "hex", 0.0, 2.0),
    ("23/03/21,,nbsp\u00a0,(5),5-,,1023", "23/03/21", "nbsp\u00a0", 0.0, 0.0),
]


@pytest.fixture(scope="module")
def edge_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    content = HEADER + "\n" + "\n".join(line for line, *_ in EDGE_LINES) + "\n"
    write_tables(spark, folder, statement_exports=exports_frame(spark, [(1, content)]))
    return folder


def _same(a: float, b: float) -> bool:
    if math.isnan(b):
        return math.isnan(a)
    return a == b


def test_edge_cases_load_as_documented(spark, edge_tables):
    rows = parsing.statement_project(spark, edge_tables).orderBy("line_no").collect()
    assert len(rows) == len(EDGE_LINES)
    for row, (line, date, kind, received, paid) in zip(rows, EDGE_LINES):
        assert row.date == date, line
        assert row.transaction_type == kind, line
        assert _same(row.amount_received, received), line
        assert _same(row.amount_paid, paid), line
    assert [r.line_no for r in rows] == list(range(2, 2 + len(EDGE_LINES)))


def test_split_fields_keep_quotes_and_padding(spark, edge_tables):
    rows = {r.line_no: r for r in parsing.statement_split_fields(spark, edge_tables).collect()}
    padded = rows[7]
    assert (padded.c0, padded.c1, padded.c2, padded.c3) == (" 05/03/21 ", None, "\tpadded ", " 8.5 ")
    shifted = rows[4]
    assert (shifted.c2, shifted.c3, shifted.c4) == ('"rent', " March\"", "4")


@pytest.mark.parametrize(
    "line, accepted",
    [
        ("d,,t", True),
        ("d,,,,3", True),
        ("d,, ", True),
        (",,,,,,,x", True),
        ("d", False),
        ("d,x", False),
        ("d,,,,,,", False),
        (",,,,,,", False),
    ],
)
def test_short_rows(spark, tmp_path, line, accepted):
    folder = write_tables(
        spark, str(tmp_path), statement_exports=exports_frame(spark, [(7, HEADER + "\n" + line + "\n")])
    )
    rejected = parsing.statement_check_rows(spark, folder).collect()
    assert (len(rejected) == 0) == accepted
    if not accepted:
        assert rejected[0].line == line and rejected[0].line_no == 2


def test_ingest_fails_naming_the_file(spark, tmp_path):
    content = HEADER + "\n01/01/24,,ok,1,,,1\n02/01/24\n"
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, [(9, content)]))
    with pytest.raises(Exception) as err:
        parsing.statement_ingest(spark, folder).collect()
    assert "f9.csv" in str(err.value) and "line 3" in str(err.value)


def test_ingest_counts_and_checks(spark, tmp_path):
    content = HEADER + "\n01/01/24,,ok,1,,,1\n02/01/24,,ok,,2,,2\n"
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, [(9, content)]))
    df = parsing.statement_ingest(spark, folder)
    assert df.columns == ["date", "transaction_type", "amount_received", "amount_paid"]
    assert df.count() == 2


def test_file_level_cases(spark, tmp_path):
    files = [
        (1, ""),
        (2, HEADER),
        (3, "\ufeff" + HEADER + "\r\n01/01/24,,crlf,1,,,1\r\n02/01/24,,crlf,,2,,2"),
        (4, "\n  \n" + HEADER + "\n\t\n03/01/24,,after blank,1,,,3\n \n"),
        (5, "01/01/24,,lost as header,5,,,1\n02/01/24,,kept,,6,,2\n"),
        (6, HEADER + "\r01/01/24,,cr only,1,,,1\r"),
        (7, HEADER + "\n01/01/24,,x,1,,,1\n" + HEADER + "\n"),
    ]
    folder = write_tables(spark, str(tmp_path), statement_exports=exports_frame(spark, files))
    scan = {(r.export_id, r.line_no): r.line for r in parsing.statement_scan(spark, folder).collect()}
    assert not any(k[0] == 1 for k in scan)
    assert scan[(2, 1)] == HEADER
    assert scan[(3, 1)] == HEADER and scan[(3, 3)] == "02/01/24,,crlf,,2,,2" and (3, 4) not in scan
    assert scan[(4, 1)] == "" and scan[(4, 2)] == "  " and (4, 7) not in scan
    project = parsing.statement_project(spark, folder).collect()
    by_file = {}
    for r in project:
        by_file.setdefault(r.export_id, []).append(r)
    assert 1 not in by_file and 2 not in by_file
    assert sorted(r.transaction_type for r in by_file[3]) == ["crlf", "crlf"]
    assert [(r.line_no, r.transaction_type) for r in by_file[4]] == [(5, "after blank")]
    assert [r.transaction_type for r in by_file[5]] == ["kept"]
    assert [r.transaction_type for r in by_file[6]] == ["cr only"]
    assert sorted(r.transaction_type for r in by_file[7]) == ["type", "x"]
    validation = {r.export_id: r for r in parsing.statement_file_validation(spark, folder).collect()}
    assert validation[1].status == "empty" and validation[1].line_count == 0
    assert validation[3].has_bom and validation[3].has_crlf and not validation[3].final_newline
    assert validation[4].blank_lines == 4 and validation[4].data_lines == 1
    headerless = {r.export_id: r.lost_line for r in parsing.statement_headerless_files(spark, folder).collect()}
    assert headerless == {5: "01/01/24,,lost as header,5,,,1"}
    repeated = [(r.export_id, r.line_no) for r in parsing.statement_repeated_header_rows(spark, folder).collect()]
    assert repeated == [(7, 3)]


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        parsing.statement_scan(spark, str(tmp_path / "nowhere"))
