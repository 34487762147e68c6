"""Tables out of spreadsheet rows.

The HR and finance workbooks arrive as one row per spreadsheet row: workbook,
folder, sheet_pos, sheet, row_pos and the list of cells as text.  Each function
finds its own part of the layout and returns plain lines.  Places of rows and
cells count from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmetrics.functions.columns import normalize_text, to_number, trim_unicode
from staffmetrics.sources.sinks import materialize

ROW_SCHEMA = "workbook string, folder string, sheet_pos int, sheet string, row_pos int, cells array<string>"

# Landed columns of the absence journal and the headers they stand under.
ABSENCE_HEADERS = {
    "employee_code": "Employee Code",
    "absence_date": "Date Absence",
    "absence_days": "Jours Ouvrés Absence",
    "reason_detail": "Motif Jour Absence",
    "reason_group": "Regroupement Jour Absences",
    "company": "Société",
}
REQUIRED_HEADERS = ("Employee Code", "Date Absence", "Jours Ouvrés Absence")
LAST_HEADER_ROW = 3

# Scope: the cell of the label and the cells of the years' amounts.
LEDGER_BLOCKS = {"group": (0, {2022: 1, 2023: 2, 2024: 3, 2025: 4}), "europe": (6, {2022: 7, 2023: 8, 2024: 9, 2025: 10})}
REVENUE, COSTS = "Net Banking Income (PNB)", ("Other Operating Costs", "Total Personnel Costs")
FTE_ROWS = {"group": "TOTAL (Toutes Filiales conso)", "europe": "o/w TOTAL (Europe)"}
FTE_CAPTION = "ETP moyen période"

PAY_SHEETS = {"Compensation Data FR": "France", "Compensation Data LU": "Luxembourg"}
PAY_BLOCK_STARTS = (0, 6, 12)
PAY_FIRST_LINE = 4
PAY_TOTALS = ("", "total", "total general")


def workbook_rows(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """The spreadsheet rows of one folder of workbooks."""
    return spark.read.schema(ROW_SCHEMA).parquet(f"{base_dir}/workbook_rows.parquet").where(F.col("folder") == folder)


def _year(text: Column) -> Column:
    """The first four consecutive digits, or NULL."""
    return F.regexp_extract(text, "[0-9]{4}", 0).try_cast("int")


def absence_lines(rows: DataFrame) -> DataFrame:
    """One line per journal row below the first header row of each workbook; cell text stays unchanged.

    Of columns with the same header the leftmost counts.  A column that the
    workbook lacks, or that a row is too short to reach, gives NULL.
    """
    headers = F.transform("cells", trim_unicode)
    is_header = F.col("row_pos") <= LAST_HEADER_ROW
    for name in REQUIRED_HEADERS:
        is_header &= F.array_contains("headers", name)
    place = F.struct("sheet_pos", "row_pos", "headers")
    # Only the first rows of a sheet can hold a header, so the others are not looked at.
    tops = rows.withColumn("headers", F.when(F.col("row_pos") <= LAST_HEADER_ROW, headers))
    found = materialize(tops.groupBy("workbook").agg(F.min(F.when(is_header, place)).alias("header")))
    without = sorted(r["workbook"] for r in found.where("header is null").select("workbook").collect())
    if without:
        raise ValueError(f"no header row in absence workbook(s): {', '.join(without)}")
    # An index of -1, for a header that isn't there, gives NULL.
    cell = lambda name: F.get("cells", (F.array_position("header.headers", name) - 1).cast("int"))
    lines = rows.join(found, "workbook").where("sheet_pos = header.sheet_pos and row_pos > header.row_pos").select(
        "workbook", "sheet", "row_pos", *(cell(name).alias(column) for column, name in ABSENCE_HEADERS.items()))
    filled = F.lit(False)
    for column in ABSENCE_HEADERS:
        filled |= F.coalesce(trim_unicode(column) != "", F.lit(False))
    return lines.where(filled)


def finance_figures(rows: DataFrame) -> DataFrame:
    """Yearly amounts and average FTE per scope: workbook, scope, metric, year, value.  Costs are positive."""
    cell = lambda i: F.get("cells", F.lit(i))
    amounts = F.array(*(
        F.struct(F.lit(scope).alias("scope"), trim_unicode(cell(label)).alias("metric"), F.lit(year).alias("year"),
                 to_number(cell(at)).alias("value"))
        for scope, (label, years) in LEDGER_BLOCKS.items() for year, at in years.items()))
    ledger = rows.where("sheet = 'Synthese_PL' and row_pos >= 1").select("workbook", F.inline(amounts)).where(
        F.col("metric").isin(REVENUE, *COSTS) & F.col("value").isNotNull()).withColumn(
        "value", F.when(F.col("metric").isin(*COSTS), F.abs("value")).otherwise(F.col("value")))

    sheet = rows.where("sheet = 'Synthese_ETP'")
    line = lambda where: F.min_by("cells", F.when(where, F.col("row_pos")))
    lines = sheet.groupBy("workbook").agg(
        line(F.col("row_pos") == 0).alias("years"), line(F.col("row_pos") == 1).alias("captions"),
        *(line(F.contains(cell(0), F.lit(label))).alias(scope) for scope, label in FTE_ROWS.items()))
    year = F.coalesce(_year(F.get("years", F.col("at"))), _year(F.get("years", F.col("at") - 1)))
    scopes = F.array(*(F.struct(F.lit(scope).alias("scope"), to_number(F.get(scope, F.col("at"))).alias("value"))
                       for scope in FTE_ROWS))
    fte = materialize(lines.select("*", F.posexplode("captions").alias("at", "caption")).where(
        trim_unicode("caption") == FTE_CAPTION).select("workbook", year.alias("year"), F.inline(scopes)).where(
        "year is not null and value is not null"))
    found = fte.groupBy("workbook").agg(F.collect_set("scope").alias("scopes"))
    lacking = rows.select("workbook").distinct().join(found, "workbook", "left").select(
        "workbook", F.explode(F.array_except(F.array(*map(F.lit, FTE_ROWS)), F.coalesce("scopes", F.array()))).alias("scope"))
    missing = sorted(f"{r['scope']} in {r['workbook']}" for r in lacking.collect())
    if missing:
        raise ValueError(f"no average FTE value for scope(s): {', '.join(missing)}")
    return ledger.unionByName(fte.withColumn("metric", F.lit(FTE_CAPTION)))


def pay_lines(rows: DataFrame) -> DataFrame:
    """One line per job of each yearly block of the country sheets; total lines and lines without a salary are left out."""
    sheets = rows.where(F.col("sheet").isin(*PAY_SHEETS))
    at = lambda i: F.get("cells", F.col("block_start") + i)
    blocks = sheets.withColumn("block_start", F.explode(F.array(*map(F.lit, PAY_BLOCK_STARTS))))
    years = blocks.where("row_pos = 1").select("workbook", "sheet", "block_start", _year(at(1)).alias("year")).where(
        "year is not null")
    country = F.element_at(F.create_map(*(F.lit(x) for pair in PAY_SHEETS.items() for x in pair)), F.col("sheet"))
    return blocks.where(F.col("row_pos") >= PAY_FIRST_LINE).join(years, ["workbook", "sheet", "block_start"]).select(
        "workbook", country.alias("country"), "year", "block_start", "row_pos", trim_unicode(at(0)).alias("job"),
        to_number(at(1)).alias("headcount"), to_number(at(2)).alias("avg_fixed_salary"),
        to_number(at(3)).alias("avg_variable_salary")).where(
        ~normalize_text("job").isin(*PAY_TOTALS) & F.coalesce("avg_fixed_salary", "avg_variable_salary").isNotNull())


def absence_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All absence workbooks as one written journal of raw absence lines."""
    return materialize(absence_lines(workbook_rows(spark, base_dir, "absences")))


def finance_workbook(spark: SparkSession, base_dir: str) -> DataFrame:
    """The finance workbook's yearly figures per scope, as a written table."""
    return materialize(finance_figures(workbook_rows(spark, base_dir, "finance")))


def pay_workbook(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pay workbook's yearly blocks as one written pay grid; fails when it has no line."""
    grid = materialize(pay_lines(workbook_rows(spark, base_dir, "remuneration")))
    if grid.isEmpty():
        raise ValueError("no pay line found in the pay workbooks")
    return grid


# ------------------------------------------------------- sheets whose first row is the header

# Landed columns and the headers they stand under, per folder; the spelling is that of the files.
STAFF_HEADERS = {
    "employee_id": "ID Employee",
    "period": "PERIOD",
    "country": "COUNTRY_GROUP_LABEL_EN",
    "country_code": "COUNTRY_GROUP",
    "entity": "ENTITY_LABEL_LOCAL",
    "job": "POSTE_LABEL_LOCAL",
    "age_range": "Age range",
    "gender": "SEXE_GROUP_LABEL_EN",
    "contract_type": "CONTRACT_GROUP_LABEL_EN",
    "hire_date": "DATE_ENTRY_GROUP",
    "post_date": "DATE_ENTRY_POSTE",
}
TRAINING_HEADERS = {
    "employee_code": "Employee Code",
    "total_training_hours": "Total_Training_Hours",
    "session_start_date": "Seesion_Start_Date",
    "session_end_date": "Session_End_Date",
    "year": "Year",
    "status": "Status",
    "session_id": "Session_ID",
    "certifications": "Certifications",
}
TRAINING_OPTIONAL = ("session_start_date", "session_end_date", "year")
REVIEW_HEADERS = {
    "employee_ref": "IUG",
    "review_year": "Année",
    "performance_score": "Note de performance",
    "job_title": "Libellé emploi",
    "country_code": "Pays",
    "legal_employer": "Nom de l'employeur légal",
}
SURVEY_HEADERS = {
    "employee_ref": "Matricule",
    "status": "Status",
    "session_start_date": "Date de début de session",
    "session_end_date": "Date de fin de session",
    "response_date": "Date",
}
SURVEY_OPTIONAL = ("status", "session_start_date", "session_end_date", "response_date")
# A survey column is a question if its normalised header contains one of these.
SURVEY_QUESTIONS = (
    "considerez vous que cette formation vous a permis",
    "la formation a t elle repondu a vos attentes initiales",
    "estimez vous que la formation etait en adequation",
    "recommanderiez vous ce stage",
    "utilisez vous les connaissances acquises",
)


def hr_sheet_rows(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """The spreadsheet rows of one folder of plain HR workbooks."""
    return spark.read.schema(ROW_SCHEMA).parquet(f"{base_dir}/hr_sheet_rows.parquet").where(F.col("folder") == folder)


def _sheet_headers(rows: DataFrame, sheet: str) -> DataFrame:
    """Every workbook with the trimmed headers of its sheet, NULL if it has no such sheet or the sheet no first row."""
    first = (F.col("sheet") == sheet) & (F.col("row_pos") == 0)
    return rows.groupBy("workbook").agg(F.min_by(F.when(first, F.transform("cells", trim_unicode)), F.when(
        first, F.col("sheet_pos"))).alias("headers"))


def _fail_on(lacking: DataFrame, sheet: str) -> None:
    """Raise with all workbooks of a table of workbook and what it lacks."""
    found = sorted(f"{r['workbook']} ({r['lacks']})" for r in lacking.select("workbook", "lacks").collect())
    if found:
        raise ValueError(f"workbook(s) without sheet '{sheet}' or a required header: {', '.join(found)}")


def sheet_lines(rows: DataFrame, sheet: str, headers: dict[str, str], optional: tuple[str, ...] = ()) -> DataFrame:
    """One line per row below the header of ``sheet`` in each workbook, with the cells under ``headers`` as they are.

    Of columns with the same header the leftmost counts.  Columns outside
    ``optional`` must be in every workbook, or all workbooks that lack one are
    named in an error.  Rows that are blank in all these columns are left out.
    """
    found = materialize(_sheet_headers(rows, sheet))
    required = F.array(*(F.lit(h) for c, h in headers.items() if c not in optional))
    _fail_on(found.withColumn("lacks", F.when(F.col("headers").isNull(), F.lit("sheet")).otherwise(
        F.array_join(F.array_except(required, "headers"), ", "))).where("lacks != ''"), sheet)
    # An index of -1, for a header that isn't there, gives NULL.
    cell = lambda name: F.get("cells", (F.array_position("headers", name) - 1).cast("int"))
    lines = rows.where((F.col("sheet") == sheet) & (F.col("row_pos") > 0)).join(found, "workbook").select(
        "workbook", "row_pos", *(cell(name).alias(column) for column, name in headers.items()))
    return lines.where(_any_filled(*map(F.col, headers)))


def _any_filled(*cells: Column) -> Column:
    return F.exists(F.array(*cells), lambda text: F.coalesce(trim_unicode(text) != "", F.lit(False)))


def survey_lines(rows: DataFrame, sheet: str = "Data") -> DataFrame:
    """One line per answered survey: the named columns, and the answers to the workbook's questions from left to right."""
    headers = materialize(_sheet_headers(rows, sheet))
    asked = F.lit(False)
    for question in SURVEY_QUESTIONS:
        asked |= F.contains(F.col("norm"), F.lit(question))
    questions = headers.select("workbook", F.posexplode("headers").alias("at", "header")).withColumn(
        "norm", normalize_text("header")).where(asked).groupBy("workbook").agg(F.sort_array(F.collect_list("at")).alias("questions"))
    found = materialize(headers.join(questions, "workbook", "left"))
    _fail_on(found.withColumn("lacks", F.when(F.col("headers").isNull(), F.lit("sheet")).when(
        ~F.array_contains("headers", SURVEY_HEADERS["employee_ref"]), F.lit(SURVEY_HEADERS["employee_ref"])).when(
        F.col("questions").isNull(), F.lit("any question"))).where("lacks is not null"), sheet)
    cell = lambda name: F.get("cells", (F.array_position("headers", name) - 1).cast("int"))
    lines = rows.where((F.col("sheet") == sheet) & (F.col("row_pos") > 0)).join(found, "workbook").select(
        "workbook", "row_pos", *(cell(name).alias(column) for column, name in SURVEY_HEADERS.items()),
        F.transform("questions", lambda at: F.get("cells", at)).alias("answers"))
    return lines.where(_any_filled(F.col("employee_ref")) | F.exists(
        "answers", lambda text: F.coalesce(trim_unicode(text) != "", F.lit(False))))


def staff_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All monthly staff workbooks as one written table of raw staff lines."""
    return materialize(sheet_lines(hr_sheet_rows(spark, base_dir, "effectifs"), "Sheet1", STAFF_HEADERS))


def training_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All training workbooks as one written table of raw attendance lines."""
    return materialize(sheet_lines(hr_sheet_rows(spark, base_dir, "formations"), "Final_CSV", TRAINING_HEADERS, TRAINING_OPTIONAL))


def appraisal_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All annual review workbooks as one written table of raw review lines."""
    return materialize(sheet_lines(hr_sheet_rows(spark, base_dir, "evaluations"), "Database", REVIEW_HEADERS))


def survey_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All workbooks of delayed training surveys as one written table of raw answers."""
    return materialize(survey_lines(hr_sheet_rows(spark, base_dir, "enquetes")))
