import csv
import io
import os

from cellar.sources.csv import csv_files, csv_source, land_csv_lines, parse_csv_lines
from cellar.schema import FEED_COLUMNS

LINES = "file_name string, line_no long, line string"


def brute_parse(rows, columns):
    """Parse (file, line_no, line) rows with Python's csv module."""
    headers, good, bad = {}, {}, {}
    for f, n, line in rows:
        if n == 1:
            text = line[:-1] if line.endswith("\r") else line
            headers[f] = next(csv.reader(io.StringIO(text.lstrip("﻿"), newline="")))
    for f, n, line in rows:
        if n == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        if text.count('"') % 2:
            bad[(f, n)] = ("unclosed_quote", None)
            continue
        fields = next(csv.reader(io.StringIO(text, newline="")))
        if len(fields) != len(headers.get(f, [])):
            bad[(f, n)] = ("field_count", len(fields))
            continue
        by_name = dict(zip(headers[f], fields))
        good[(f, n)] = tuple((by_name.get(c) or None) for c in columns)
    return good, bad


def parsed(spark, rows, columns):
    out = parse_csv_lines(spark.createDataFrame(rows, LINES), columns)
    good = {(r["file_name"], r["line_no"]): tuple(r[c] for c in columns) for r in out.rows.collect()}
    bad = {(r["file_name"], r["line_no"]): (r["reason"], r["fields"]) for r in out.bad_lines.collect()}
    return good, bad


def test_quotes_breaks_and_bad_lines(spark):
    # Made-up export lines, with every kind of damage the parser must handle.
    rows = [
        ("a.csv", 1, "﻿x,y,z\r"),
        ("a.csv", 2, "1,2,3"),
        ("a.csv", 3, '"q, with comma","say ""hi""","line\nbreak"'),
        ("a.csv", 4, "1,,3\r"),
        ("a.csv", 5, ""),
        ("a.csv", 6, "\r"),
        ("a.csv", 7, "1,2"),
        ("a.csv", 8, "1,2,3,4"),
        ("a.csv", 9, '1,"open,3'),
        ("a.csv", 10, "😀,é,|"),
        ("a.csv", 11, 'u"v"w,"",3'),
        ("b.csv", 1, "z,x,y"),
        ("b.csv", 2, "3,1,2"),
        ("no header.csv", 2, "1,2,3"),
    ]
    good, bad = parsed(spark, rows, ["x", "y", "z"])
    assert good == {
        ("a.csv", 2): ("1", "2", "3"),
        ("a.csv", 3): ("q, with comma", 'say "hi"', "line\nbreak"),
        ("a.csv", 4): ("1", None, "3"),
        ("a.csv", 10): ("😀", "é", "|"),
        ("a.csv", 11): ('u"v"w', None, "3"),
        ("b.csv", 2): ("1", "2", "3"),
    }
    assert bad == {
        ("a.csv", 7): ("field_count", 2),
        ("a.csv", 8): ("field_count", 4),
        ("a.csv", 9): ("unclosed_quote", None),
        ("no header.csv", 2): ("field_count", 3),
    }
    assert (good, bad) == brute_parse(rows, ["x", "y", "z"])


def test_feed_exports_match_python_csv(spark, small):
    lines = spark.read.parquet(os.path.join(small, "feed_csv_lines.parquet"))
    rows = [tuple(r) for r in lines.collect()]
    assert parsed(spark, rows, FEED_COLUMNS) == brute_parse(rows, FEED_COLUMNS)


def test_csv_files_round_trip(spark, workdir):
    path = os.path.join(workdir, "in.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(["k", "v"])
        w.writerow(["1", 'a "b", c'])
        w.writerow(["2", "x\ny"])
    got = sorted(tuple(r) for r in csv_source(spark, path, multi_line=True).collect())
    assert got == [("1", 'a "b", c'), ("2", "x\ny")]


def test_landed_parse_equals_direct_parse(spark, small, workdir):
    lines = spark.read.parquet(os.path.join(small, "feed_csv_lines.parquet"))
    direct = parse_csv_lines(lines, FEED_COLUMNS)
    landed = land_csv_lines(lines, FEED_COLUMNS, os.path.join(workdir, "landed"))
    assert sorted(tuple(r) for r in landed.rows.collect()) == sorted(tuple(r) for r in direct.rows.collect())
    assert sorted(tuple(r) for r in landed.bad_lines.collect()) == sorted(tuple(r) for r in direct.bad_lines.collect())


def test_files_of_a_folder_follow_their_own_headers(spark, workdir):
    # Made-up exports: another column order, a byte-order mark, a missing column, line breaks in quotes and damaged lines.
    written = {
        "a.csv": 'id,name,note\n1,anna,"two\nlines"\n2,bert,"a ""b"", c"\n3,short\n4,too,many,fields\n',
        "b.csv": "﻿name,id\ncarl,5\n",
        "c.csv": "id,id\n6,7\n",
        "d.csv": "",
    }
    for name, text in written.items():
        with open(os.path.join(workdir, name), "w", newline="") as f:
            f.write(text)
    got = csv_files(spark, workdir)
    rows = {(r["id"], r["name"], r["note"]) for r in got.rows.select("id", "name", "note").collect()}
    assert rows == {("1", "anna", "two\nlines"), ("2", "bert", 'a "b", c'), ("5", "carl", None)}
    bad = {(r["file_name"], r["record"].strip(), r["reason"]) for r in got.bad_lines.collect()}
    assert bad == {("a.csv", "3,short", "field_count"), ("a.csv", "4,too,many,fields", "field_count"), ("c.csv", "6,7", "repeated_column")}
    assert csv_source(spark, workdir).count() == 3


def test_folder_without_lines(spark, workdir):
    open(os.path.join(workdir, "empty.csv"), "w").close()
    got = csv_files(spark, workdir)
    assert (got.rows.count(), got.bad_lines.count()) == (0, 0)
