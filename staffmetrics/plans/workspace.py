"""A lazily built set of canonical and intermediate tables for one delivery.

Every KPI family reads the same canonical inputs; ``Workspace`` builds each
of them at most once per instance, so a job that publishes many result tables
plans them over shared DataFrames (and shared checkpoints) instead of
re-deriving each input.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staffmetrics.ml import attrition as ml
from staffmetrics.ml import segments as sg
from staffmetrics.operators.ordered import latest_rows
from staffmetrics.operators.panel import observed_months
from staffmetrics.params import (
    AbsenceParams,
    ActionParams,
    LearningParams,
    ModelParams,
    ReviewCountryParams,
    RiskParams,
    RoleParams,
    SegmentParams,
    ValueParams,
)
from staffmetrics.plans import decisions as de
from staffmetrics.plans import absence as ab
from staffmetrics.plans import assets as hv
from staffmetrics.plans import learning as le
from staffmetrics.plans import risk as rk
from staffmetrics.plans import roles as ro
from staffmetrics.plans import value as va
from staffmetrics.sources import canonical as cn
from staffmetrics.sources.dealt import deal, make_room
from staffmetrics.sources.sinks import materialize
from staffmetrics.sources.tables import SourceTables


class Workspace:
    def __init__(self, spark: SparkSession, base_dir: str,
                 value_params: ValueParams | None = None,
                 risk_params: RiskParams | None = None,
                 learning_params: LearningParams | None = None,
                 absence_params: AbsenceParams | None = None,
                 role_params: RoleParams | None = None,
                 review_params: ReviewCountryParams | None = None,
                 model_params: ModelParams | None = None,
                 segment_params: SegmentParams | None = None,
                 action_params: ActionParams | None = None,
                 lists_dir: str | None = None) -> None:
        self.spark = spark
        self.base_dir = base_dir
        self.raw = SourceTables(spark, base_dir, lists_dir)
        self.value_params = value_params or ValueParams()
        self.risk_params = risk_params or RiskParams()
        self.learning_params = learning_params or LearningParams()
        self.absence_params = absence_params or AbsenceParams()
        self.role_params = role_params or RoleParams()
        self.review_params = review_params or self.role_params.review_country
        self.model_params = model_params or ModelParams()
        self.segment_params = segment_params or SegmentParams()
        self.action_params = action_params or ActionParams()
        self._written: set[str] = set()

    def use_written(self, name: str, table: DataFrame) -> None:
        """From now on, build on a written copy of the table ``name``."""
        self.__dict__[name] = table
        self._written = self._written | {name}

    def sharing(self, *names: str) -> Workspace:
        """Write the named tables once, for results that read them several times."""
        for name in names:
            if name not in self._written:
                self.use_written(name, materialize(getattr(self, name)))
        return self

    def dealt_by_employee(self, *names: str) -> Workspace:
        """Write the named tables once, dealt by employee, for results with several windows or joins by employee."""
        for name in names:
            if name not in self._written:
                self.use_written(name, deal(getattr(self, name), "employee_id"))
        return self

    # canonical inputs
    @cached_property
    def staff(self) -> DataFrame:
        # The largest table; what is made of it is sorted and joined by employee again and again.
        make_room(self.raw.staff_months)
        return cn.canonical_staff_months(self.raw.staff_months)

    @cached_property
    def absence(self) -> DataFrame:
        return cn.canonical_absence(self.raw.absence_lines)

    @cached_property
    def training(self) -> DataFrame:
        return cn.canonical_training(self.raw.training_records)

    @cached_property
    def appraisals(self) -> DataFrame:
        return cn.canonical_appraisals(self.raw.appraisals, self.review_params)

    @cached_property
    def quick_surveys(self) -> DataFrame:
        return cn.canonical_quick_surveys(self.raw.quick_surveys)

    @cached_property
    def cold_surveys(self) -> DataFrame:
        return cn.canonical_cold_surveys(self.raw.cold_surveys)

    # value creation
    @cached_property
    def value(self) -> DataFrame:
        return va.value_creation(self.raw.ledger, self.raw.fte_grid, self.value_params)

    @cached_property
    def finance(self) -> DataFrame:
        return ab.finance_reference(self.value, self.absence_params)

    # absence
    @cached_property
    def dimension(self) -> DataFrame:
        # Written staff lines lie dealt by employee, and stay where they are if nothing else is asked for.
        return ab.panel_dimension(self.staff, ["employee_id"] if "staff" in self._written else None)

    @cached_property
    def absence_standardized(self) -> DataFrame:
        return ab.absence_standardized(self.absence, self.absence_params)

    @cached_property
    def absence_fact(self) -> DataFrame:
        return ab.absence_fact(self.absence_standardized, self.dimension, self.absence_params)

    @cached_property
    def absence_totals(self) -> DataFrame:
        """What the absence roll-ups add up: the fact, or its written cells in jobs that make several of them."""
        return self.absence_fact

    @cached_property
    def monthly_drag(self) -> DataFrame:
        return ab.monthly_drag(self.absence_totals, self.dimension, self.absence_params)

    @cached_property
    def absence_cost(self) -> DataFrame:
        return ab.absence_cost(self.monthly_drag, self.finance)

    @cached_property
    def entity_year_drag(self) -> DataFrame:
        return ab.entity_year_drag(self.absence_totals, self.dimension, self.finance, self.absence_params)

    @cached_property
    def reason_group_year_drag(self) -> DataFrame:
        return ab.reason_year_drag(self.absence_totals, self.finance, "reason_group", self.absence_params)

    @cached_property
    def reason_detail_year_drag(self) -> DataFrame:
        return ab.reason_year_drag(self.absence_totals, self.finance, "reason_detail", self.absence_params)

    @cached_property
    def latest_entity_drag(self) -> DataFrame:
        ws = self.sharing("absence_fact")
        return ab.at_latest_cost_year(ws.entity_year_drag, ws.absence_cost, "entity")

    @cached_property
    def latest_reason_group_drag(self) -> DataFrame:
        ws = self.sharing("absence_fact")
        return ab.at_latest_cost_year(ws.reason_group_year_drag, ws.absence_cost, "reason_group")

    @cached_property
    def latest_reason_detail_drag(self) -> DataFrame:
        ws = self.sharing("absence_fact")
        return ab.at_latest_cost_year(ws.reason_detail_year_drag, ws.absence_cost, "reason_detail")

    # risk
    @cached_property
    def employee_month(self) -> DataFrame:
        return rk.employee_month(self.staff)

    @cached_property
    def calendar(self) -> DataFrame:
        # The lines have the same months as the panel that is made of them, and need no shuffle of employees.
        return observed_months(self.staff)

    @cached_property
    def absence_monthly(self) -> DataFrame:
        return rk.absence_monthly(self.absence)

    @cached_property
    def training_monthly(self) -> DataFrame:
        return rk.training_monthly(self.training)

    @cached_property
    def performance_yearly(self) -> DataFrame:
        return rk.performance_yearly(self.appraisals)

    @cached_property
    def risk_features(self) -> DataFrame:
        return rk.risk_features(
            self.employee_month, self.absence_monthly, self.training_monthly, self.performance_yearly,
            self.risk_params, self.calendar,
        )

    @cached_property
    def attrition_risk(self) -> DataFrame:
        # Every roll-up, the model and the segmentation re-read the scored table, which is
        # written once inside attrition_risk; banding it is a projection with one-row cuts.
        return rk.attrition_risk(self.risk_features, self.risk_params)

    @cached_property
    def score_sketches(self) -> DataFrame:
        return materialize(rk.score_sketches(self.attrition_risk))

    @cached_property
    def latest_risk(self) -> DataFrame:
        return latest_rows(self.attrition_risk, "period")

    @cached_property
    def risk_trend(self) -> DataFrame:
        return rk.risk_trend(self.attrition_risk)

    @cached_property
    def entity_risk(self) -> DataFrame:
        return rk.group_risk(self.latest_risk, ["entity"])

    @cached_property
    def job_risk(self) -> DataFrame:
        return rk.group_risk(self.latest_risk, ["job"])

    # learning
    @cached_property
    def employee_year(self) -> DataFrame:
        return le.employee_year(self.staff)

    @cached_property
    def training_yearly(self) -> DataFrame:
        return le.training_yearly(self.training, self.learning_params)

    @cached_property
    def quick_review_yearly(self) -> DataFrame:
        return le.quick_review_yearly(self.quick_surveys)

    @cached_property
    def cold_review_yearly(self) -> DataFrame:
        return le.cold_review_yearly(self.cold_surveys, self.learning_params)

    @cached_property
    def learning(self) -> DataFrame:
        return le.learning_performance(
            self.employee_year, self.training_yearly, self.quick_review_yearly, self.cold_review_yearly,
            self.performance_yearly, self.learning_params,
        )

    @cached_property
    def latest_learning(self) -> DataFrame:
        return latest_rows(self.sharing("learning").learning, "year")

    @cached_property
    def learning_yearly_summary(self) -> DataFrame:
        return le.learning_yearly_summary(self.learning)

    @cached_property
    def trained_vs_non_trained(self) -> DataFrame:
        return le.trained_vs_non_trained(self.learning)

    @cached_property
    def entity_learning(self) -> DataFrame:
        return le.entity_learning(self.latest_learning)

    # role cost
    @cached_property
    def compensation_long(self) -> DataFrame:
        return ro.compensation_long(self.raw.pay_grid, self.role_params)

    @cached_property
    def employee_year_roles(self) -> DataFrame:
        return ro.employee_year_roles(self.staff, self.role_params)

    @cached_property
    def role_performance(self) -> DataFrame:
        return ro.role_performance(self.appraisals)

    @cached_property
    def role_cost(self) -> DataFrame:
        return ro.role_cost(self.employee_year_roles, self.compensation_long, self.role_performance)

    @cached_property
    def latest_role_cost(self) -> DataFrame:
        return ro.latest_role_cost(self.role_cost)

    @cached_property
    def country_year_summary(self) -> DataFrame:
        return ro.country_year_summary(self.role_cost)

    @cached_property
    def asset_value(self) -> DataFrame:
        return hv.human_asset_value(self.employee_year_roles, self.compensation_long)

    # predictive layer
    @cached_property
    def attrition_dataset(self) -> DataFrame:
        return ml.attrition_dataset(self.attrition_risk, self.model_params)

    @cached_property
    def attrition_model(self) -> ml.AttritionModel:
        return ml.fit_attrition_model(self.attrition_dataset, self.model_params)

    @cached_property
    def attrition_predictions(self) -> DataFrame:
        return self.attrition_model.predict().select("employee_id", "period", "attrition_probability")

    @cached_property
    def split(self) -> DataFrame:
        if "attrition_model" in self.__dict__:
            return self.attrition_model.split
        return materialize(ml.stratified_split(self.attrition_dataset, self.model_params))

    @cached_property
    def segmentation(self) -> sg.Segmentation:
        return sg.workforce_segments(self.attrition_risk, self.segment_params)

    @cached_property
    def segment_profile(self) -> DataFrame:
        return sg.segment_profile(self.segmentation.segments, self.segmentation.imputed, self.segment_params)

    @cached_property
    def personas(self) -> DataFrame:
        return sg.personas(self.segment_profile)

    @cached_property
    def segment_members(self) -> DataFrame:
        return sg.segment_members(self.segmentation.segments, self.personas, self.segmentation.imputed,
                                  self.segment_params)

    @cached_property
    def decision_baseline(self) -> DataFrame:
        return de.decision_baseline(self.value, self.absence_cost, self.latest_risk,
                                    self.absence_params.finance_scope, self.action_params)

    @cached_property
    def recommendations(self) -> DataFrame:
        return de.recommendations(self.attrition_predictions, self.attrition_risk, self.decision_baseline,
                                  self.segment_members, self.action_params)
