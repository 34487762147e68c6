"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from staffmetrics.functions import columns as C


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def python_normalize(text):
    if text is None:
        return ""
    folded = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii").lower()
    out = "".join(ch if ch.isalnum() else " " for ch in folded)
    return " ".join(out.split())


def test_normalize_text_folds_accents_and_punctuation(spark):
    values = ["Chargé d’études", "  CHARGE D'ETUDES ", "Réalisée", "Oui, tout à fait !", None, "", "Œuvre—x",
              "Total général", "naïve café"]
    got = one_col(spark, values, C.normalize_text)
    assert got == [python_normalize(v) for v in values]


def test_normalize_id_nulls_spreadsheet_tokens(spark):
    got = one_col(spark, [" 000000123 ", "nan", "", None, "NaT", "None", "\t42 "], C.normalize_id)
    assert got == ["000000123", None, None, None, None, None, "42"]


def test_to_number_is_strict(spark):
    got = one_col(spark, ["1", " 0.5 ", "-1", "1,5", "nan", "", None, "1e3", "+2.25"], C.to_number)
    assert got == [1.0, 0.5, -1.0, None, None, None, None, None, 2.25]


def test_whole_number_to_int(spark):
    got = one_col(spark, ["2023", "2023.0", " 2023", "2023.5", "x", None], C.whole_number_to_int)
    assert got == [2023, 2023, 2023, None, None, None]


def test_parse_date_layouts(spark):
    values = ["2023-02-10", "10/02/2023", "1/2/2023 00:00:00", "31/02/2023", "2023-02-10 08:30", "soon", None]
    day_first = one_col(spark, values, lambda c: C.parse_date(c, "day_first"))
    assert day_first == [dt.date(2023, 2, 10), dt.date(2023, 2, 10), dt.date(2023, 2, 1), None,
                         dt.date(2023, 2, 10), None, None]
    month_first = one_col(spark, ["1/2/2023", "2/31/2023"], lambda c: C.parse_date(c, "month_first"))
    assert month_first == [dt.date(2023, 1, 2), None]


def test_parse_date_allows_blanks_around_and_nothing_else(spark):
    values = ["\u00a02023-02-01 08:30\n", "\t1/2/2023 ", "x2023-02-01", "2023-2-1", "1/2/20231", "2023", ""]
    assert one_col(spark, values, C.parse_date) == [dt.date(2023, 2, 1)] * 2 + [None] * 5


def test_parse_date_searches_a_text_once(spark, capsys):
    spark.range(1).select(F.col("id").cast("string").alias("c")).select(C.parse_date("c").alias("day")).explain()
    assert capsys.readouterr().out.count("regexp_") == 1


def test_months_diff_floors_at_zero(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 31), dt.date(2021, 3, 1)), (dt.date(2022, 5, 1), dt.date(2021, 1, 1)), (None, dt.date(2021, 1, 1))],
        "s date, e date",
    )
    assert [r[0] for r in df.select(C.months_diff("s", "e")).collect()] == [14, 0, None]


def test_clip_keeps_null(spark):
    assert one_col(spark, [-1.0, 0.5, 2.0, None], C.clip, "double") == [0.0, 0.5, 1.0, None]


def test_answer_score_scale(spark):
    def norm(c):
        return C.answer_score(C.normalize_text(c))

    got = one_col(spark, ["Oui", "Oui, tout à fait", "oui en partie", "NON", "Sans avis", "Oui, plutôt", None], norm)
    assert got == [1.0, 1.0, 0.5, 0.0, None, None, None]


def test_resolve_country(spark):
    df = spark.createDataFrame(
        [("FR", "x"), (" lux ", None), ("INT", "a"), (None, "Example Bank Luxembourg"), (None, "Banque France"),
         ("DE", "y"), (None, None)],
        "code string, employer string",
    )
    got = [r[0] for r in df.select(C.resolve_country("code", C.normalize_text("employer"))).collect()]
    assert got == ["France", "Luxembourg", "Luxembourg", "Luxembourg", "France", None, None]


def test_row_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(1.0, None, 0.0), (None, None, None)], "a double, b double, c double")
    assert [r[0] for r in df.select(C.row_mean(["a", "b", "c"])).collect()] == [0.5, None]


def test_weighted_mean_falls_back(spark):
    df = spark.createDataFrame(
        [("a", 10.0, 1.0), ("a", 20.0, 3.0), ("b", 10.0, 0.0), ("b", 30.0, 0.0), ("c", 5.0, None)],
        "g string, v double, w double",
    )
    got = dict(df.groupBy("g").agg(C.weighted_mean_agg("v", "w").alias("m")).collect())
    assert got == {"a": pytest.approx(17.5), "b": pytest.approx(20.0), "c": pytest.approx(5.0)}
