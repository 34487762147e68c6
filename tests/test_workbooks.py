"""Workbook layouts become plain lines; all rows here are made up for the tests."""

from __future__ import annotations

import pytest

from staffmetrics.sources import workbooks as wb

HEADER = ["Date Absence", " Employee Code\xa0", "Jours Ouvrés Absence", "Société", "Société"]


def rows(spark, *lines):
    return spark.createDataFrame(list(lines), wb.ROW_SCHEMA)


def test_absence_lines_follow_each_workbooks_own_header(spark):
    found = wb.absence_lines(rows(
        spark,
        ("a", "absences", 0, "Cover", 0, ["Employee Code", "Notes"]),
        ("a", "absences", 1, "Days", 1, HEADER),
        ("a", "absences", 1, "Days", 2, ["01/02/2023", " 7 ", "0,5", "S1", "S2"]),
        ("a", "absences", 1, "Days", 3, ["01/02/2023", "7"]),
        ("a", "absences", 1, "Days", 4, ["\xa0", None, "", None, None, "a remark"]),
        ("a", "absences", 2, "Archive", 0, HEADER),
        ("a", "absences", 2, "Archive", 1, ["01/02/2020", "7", "1", "S1", None]),
        ("b", "absences", 0, "X", 3, ["Jours Ouvrés Absence", "Date Absence", "Employee Code", "Motif Jour Absence"]),
        ("b", "absences", 0, "X", 4, ["1", "d", "8", "RTT"]),
        ("b", "absences", 0, "X", 5, []),
    ))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "Days", 2, " 7 ", "01/02/2023", "0,5", None, None, "S1"),
        ("a", "Days", 3, "7", "01/02/2023", None, None, None, None),
        ("b", "X", 4, "8", "d", "1", "RTT", None, None),
    ]


def test_absence_workbooks_without_header_are_named(spark):
    late = ("late", "absences", 0, "X", 4, HEADER)
    other_case = ("case", "absences", 0, "X", 0, [h.lower() for h in HEADER])
    with pytest.raises(ValueError, match="case, late"):
        wb.absence_lines(rows(spark, late, other_case, ("fine", "absences", 0, "X", 0, HEADER)))


LEDGER = ("f", "finance", 1, "Synthese_PL", 1,
          [" Net Banking Income (PNB)", "10.5", "n.a.", "12", None, None, "Total Personnel Costs ", "-3", "4", "x", "-5"])
FTE_HEAD = [("f", "finance", 2, "Synthese_ETP", 0, [None, "Exercice 2022", None, "31/12/2024", "later", None]),
            ("f", "finance", 2, "Synthese_ETP", 1, ["Unit", "ETP fin", " ETP moyen période", "ETP moyen période",
                                                    "ETP moyen période", "ETP moyen période"])]
GROUP = ("f", "finance", 2, "Synthese_ETP", 3, ["TOTAL (Toutes Filiales conso)", "1", "2", "3", "4", "5"])
GROUP_AGAIN = ("f", "finance", 2, "Synthese_ETP", 5, ["TOTAL (Toutes Filiales conso) bis", "9", "9", "9", "9", "9"])
EUROPE = ("f", "finance", 2, "Synthese_ETP", 4, ["  o/w TOTAL (Europe)", "1", "n/d", "6.5", "7", "8"])


def test_finance_figures(spark):
    found = wb.finance_figures(rows(spark, LEDGER, *FTE_HEAD, GROUP_AGAIN, GROUP, EUROPE))
    fte = "ETP moyen période"
    assert sorted(tuple(r)[1:] for r in found.select("workbook", "scope", "metric", "year", "value").collect()) == sorted([
        ("group", "Net Banking Income (PNB)", 2022, 10.5), ("group", "Net Banking Income (PNB)", 2024, 12.0),
        ("europe", "Total Personnel Costs", 2022, 3.0), ("europe", "Total Personnel Costs", 2023, 4.0),
        ("europe", "Total Personnel Costs", 2025, 5.0),
        # The column under "later" takes the year to its left; the one after it finds none.
        ("group", fte, 2022, 2.0), ("group", fte, 2024, 3.0), ("group", fte, 2024, 4.0),
        ("europe", fte, 2024, 6.5), ("europe", fte, 2024, 7.0)])


def test_finance_needs_an_fte_value_per_scope(spark):
    with pytest.raises(ValueError, match="europe in f"):
        wb.finance_figures(rows(spark, LEDGER, *FTE_HEAD, GROUP))


def test_pay_lines(spark):
    sheet = lambda at, cells: ("p", "remuneration", 0, "Compensation Data LU", at, cells)
    gap = [None, None]
    found = wb.pay_lines(rows(
        spark,
        sheet(1, ["Period", "Year 2023", None, None, *gap, "Period", "none", None, None, *gap, "Period", "2025 (12)"]),
        sheet(3, ["Job", "1", "2", "3"]),
        sheet(4, [" Clerk ", "3", "n.c.", "5.5", *gap, "Clerk", "1", "1", "1", *gap, "Analyst", "x", "7"]),
        sheet(5, ["Total général", "3", "4", "5", *gap, None, None, None, None, *gap, "Clerk", "9", "n.c.", None]),
    ))
    assert sorted(map(tuple, found.collect())) == [
        ("p", "Luxembourg", 2023, 0, 4, "Clerk", 3.0, None, 5.5),
        ("p", "Luxembourg", 2025, 12, 4, "Analyst", None, 7.0, None)]


def hr_rows(spark, *lines):
    return rows(spark, *((book, "x", pos, sheet, at, cells) for book, pos, sheet, at, cells in lines))


def test_plain_sheets_follow_their_own_headers(spark):
    # All rows are made up for the test.
    columns, optional = {"a": "A", "b": "B é", "c": "C"}, ("c",)
    found = wb.sheet_lines(hr_rows(
        spark,
        ("one", 0, "Notice", 0, ["A", "B é", "C"]), ("one", 0, "Notice", 1, ["not", "this", "one"]),
        ("one", 1, "Data", 0, [" B é\xa0", None, "A", "A", "Remark"]),
        ("one", 1, "Data", 1, [" 1 ", "x", "2", "3", None]), ("one", 1, "Data", 2, ["1"]), ("one", 1, "Data", 3, ["1"]),
        ("one", 1, "Data", 4, ["\xa0", "x", "", "3", "remark"]), ("one", 1, "Data", 9, []),
        ("two", 0, "Data", 0, ["C", "a", "A", "B é"]), ("two", 0, "Data", 1, ["5", "6", "7", "8"]),
    ), "Data", columns, optional)
    assert sorted(map(tuple, found.collect())) == [
        ("one", 1, "2", " 1 ", None), ("one", 2, None, "1", None), ("one", 3, None, "1", None), ("two", 1, "7", "8", "5")]
    with pytest.raises(ValueError, match=r"case \(A\), other \(sheet\), twice \(A, B é\)"):
        wb.sheet_lines(hr_rows(spark, ("case", 0, "Data", 0, ["a", "B é"]), ("other", 0, "data", 0, ["A", "B é"]),
                               ("twice", 0, "Data", 0, ["C"]), ("fine", 0, "Data", 0, ["A", "B é"])), "Data", columns, optional)


def test_survey_answers_stand_under_questions(spark):
    # Questions and answers are made up for the test.
    useful, advise = "Utilisez-vous les connaissances acquises ?", " Recommanderiez-vous  ce stage à un collègue ?"
    header = ["Date", advise, "Matricule", "Autre question ?", useful]
    found = wb.survey_lines(hr_rows(
        spark, ("s", 0, "Data", 0, header), ("s", 0, "Data", 1, ["d", "Oui", "7", "Non", None]), ("s", 0, "Data", 2, ["d", None, "8"]),
        ("s", 0, "Data", 3, ["d", " ", None, "Non", " "]), ("s", 0, "Data", 4, [None, None, None, None, "Non"])))
    assert [(r["row_pos"], r["employee_ref"], r["response_date"], r["status"], r["answers"]) for r in found.orderBy("row_pos").collect()] == [
        (1, "7", "d", None, ["Oui", None]), (2, "8", "d", None, [None, None]), (4, None, None, None, [None, "Non"])]
    with pytest.raises(ValueError, match="none, unnamed"):
        try:
            wb.survey_lines(hr_rows(spark, ("none", 0, "Data", 0, ["Matricule", "Avis ?"]), ("unnamed", 0, "Data", 0, [useful])))
        except ValueError as e:
            raise ValueError(str(e).replace(" (any question)", "").replace(" (Matricule)", "")) from e
