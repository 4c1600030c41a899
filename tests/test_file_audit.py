"""Landed copies of invoice files that differ in every way, or not at all."""

from datetime import datetime

from popcover.sources.invoices import audit_copies


def test_changes_between_copies(spark):
    good, bad = "T1,P1,Made-up lamp,2,2024-01-01 10:00:00,1.5,7,Arvenia", "no invoice line"
    first = [(1, good), (2, bad), (3, "")]
    later = {
        "same": first[::-1], "text": [(1, good), (2, bad + " "), (3, "")], "return": [(1, good + "\r"), (2, bad), (3, "")],
        "missing": first[:2], "extra": [*first, (4, good)], "swapped": [(1, bad), (2, good), (3, "")],
        "null": [(1, good), (2, bad), (3, None)], "repeated": [*first, first[0]], "SAME": None,
    }
    rows = [(name, n, datetime(2024, 1, day), line) for name, other in later.items()
            for day, lines in ((2, first), (3, other or []), (4, first if other else [])) for n, line in lines]
    files = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string").repartition(3)
    got = {r["file_name"]: tuple(r)[1:] for r in audit_copies(files).collect()}
    assert got == {name: (3 if other else 1, 3, 1, 2, name not in ("same", "repeated", "SAME")) for name, other in later.items()}
    assert audit_copies(files.limit(0)).collect() == []
