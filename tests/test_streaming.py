"""The ingest stream reaches the batch build, whatever the batches,
restarts and re-deliveries.  The export lines are made up for the test."""

import datetime as dt

from tillroll import schema as S
from tillroll.operators import normalize as N
from tillroll.operators import profiling as P
from tillroll.sources.staging import repeated_files, to_staging

CUT1 = dt.datetime(2011, 6, 2, 6, 0)
CUT2 = dt.datetime(2011, 6, 3, 6, 0)
CUT3 = dt.datetime(2011, 6, 4, 6, 0)

FILE1 = [
    ("600001", "85048", "STAR LIGHTS", "2", "2011-06-01 09:00:00", "5.00", "12001.0", "France"),
    ("600001", "85048 ", "star lights", "2", "2011-06-01 09:00:00", "5.0", "12001.0", "France "),
    ("600002", "20001a", "TIN", "1", "2011-06-01 10:00:00", "0.001", "", "Spain"),
    ("C600003", "85048", None, "-1", "6/01/2011 11:00", "5.00", "12002", "Denmark"),
    ("A600004", "B", "Write-off", "1", "2011-06-01 12:00:00", "-9.00", "", "Spain"),
    ("600005", "30001", "MUG", "twelve", "2011-06-01 13:00:00", "N/A", "12003.0", "belgium"),
]
FILE2 = [
    ("600006", "30001", "CUP", "3", "2011-06-02 09:00:00", "4.00", "12003.0", "Austria"),
    # a late line for an invoice of the first file: a later time and a greater customer
    ("600001", "30001", "CUP", "1", "2011-06-01 09:30:00", "4.00", "12009.0", "Italy"),
]
FILE3 = [
    ("600007", "85048", "STAR LIGHTS", "4", "2011-06-03 09:00:00", "5.00", "12001.0", "France"),
    ("600001", "20001A", "TIN", "6", "2011-05-20 08:00:00", "2.555", "12001.0", "France"),
]


def _rows(name, cut, lines):
    return [(*line, name, i + 1, cut) for i, line in enumerate(lines)]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, S.EXPORT).coalesce(1).write.parquet(folder)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_files_that_repeat_a_line_are_compared(spark):
    # the export lines are made up for the test: the first file arrives twice, the third has far line numbers
    f1, f2, f3 = _rows("e1.csv", CUT1, FILE1), _rows("e2.csv", CUT2, FILE2), _rows("e3.csv", CUT3, FILE3)
    f3 = [(*r[:9], r[9] + 64 * i, r[10]) for i, r in enumerate(f3)]
    export = spark.createDataFrame(f1 + f2 + f3 + f1, S.EXPORT)
    assert [r[0] for r in repeated_files(export).collect()] == ["e1.csv"]
    assert sorted(map(str, to_staging(export).collect())) == sorted(map(str, spark.createDataFrame(f1 + f2 + f3, S.EXPORT).collect()))
    assert [tuple(r) for r in P.redelivered_files(export).collect()] == [("e1.csv", 6, 12, 2)]
