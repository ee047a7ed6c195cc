"""The credit model over one set of warehouse tables.

`CreditModel` wires the operators into the derived tables in dependency
order. Each table is built once per model. The tables with several readers
(staged facts, discrete quarters, quarterly metrics, credit metrics, the
per-company ranking inputs and the ranking) are written to a run folder on shared storage and read back, which
cuts the lineage there: a lost executor recomputes from the written table,
not from the raw facts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from creditdrift.config import DEFAULTS, Thresholds
from creditdrift.operators import metrics as M
from creditdrift.operators import periods as P
from creditdrift.operators import ranking as R
from creditdrift.operators import ratios as X
from creditdrift.operators import staging as S
from creditdrift.sources.tables import Warehouse, new_version, read_table


#: Facts that a task holds at most, on average.
TASK_FACTS = 500_000


class CreditModel:
    """Derived tables of the credit model, built lazily from companies, facts and filings."""

    #: An expression of `cik` that names groups of companies to be ranked apart; None ranks all together.
    ranked_apart: Column | None = None

    def __init__(
        self,
        spark: SparkSession,
        companies: DataFrame,
        facts: DataFrame,
        filings: DataFrame,
        thresholds: Thresholds = DEFAULTS,
        warehouse: Warehouse | None = None,
        materialise: bool = True,
    ):
        self.spark = spark
        self.companies = companies
        self.facts = facts
        self.filings = filings
        self.t = thresholds
        self.materialise = materialise
        self.warehouse = warehouse or (Warehouse(spark) if materialise else None)
        self.version = new_version()
        self.written: dict[str, str] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "CreditModel":
        """Model over the companies, facts and filings tables in `folder`."""
        return cls(
            spark,
            read_table(spark, folder, "companies"),
            read_table(spark, folder, "facts"),
            read_table(spark, folder, "filings"),
            **kw,
        )

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table with several readers to this run's folder and read it back."""
        if not self.materialise:
            return df
        path = self.warehouse.write(df, name, self.version)
        self.written[name] = path
        return self.spark.read.parquet(path)

    def publish(self) -> None:
        """Publish every table this run wrote."""
        for path in self.written.values():
            self.warehouse.publish(path)

    @cached_property
    def _tasks(self) -> int | None:
        """Tasks to deal the facts out to, or None to leave it to Spark."""
        return S.tasks_for(self.facts, TASK_FACTS)

    # staging
    @cached_property
    def stage_companies(self) -> DataFrame:
        return S.stage_companies(self.companies)

    @cached_property
    def stage_filings(self) -> DataFrame:
        return S.stage_filings(self.filings)

    @cached_property
    def latest_restatement(self) -> DataFrame:
        return self._keep("latest_restatement", S.stage_facts(self.facts, self._tasks))

    @cached_property
    def _staged_by_company(self) -> DataFrame:
        return S.by_company(self.latest_restatement, self._tasks)

    @cached_property
    def balance_facts(self) -> DataFrame:
        return S.balance_facts(self._staged_by_company)

    @cached_property
    def flow_facts(self) -> DataFrame:
        return S.flow_facts(self._staged_by_company)

    # quarters
    @cached_property
    def discrete_quarters(self) -> DataFrame:
        return self._keep("discrete_quarters", P.discrete_quarters(self.flow_facts, self.t))

    # metrics
    @cached_property
    def quarterly_metrics(self) -> DataFrame:
        quarters = S.by_company(self.discrete_quarters, self._tasks) if self.materialise else self.discrete_quarters
        return self._keep("quarterly_metrics", M.quarterly_metrics(self.balance_facts, quarters, self.t))

    @cached_property
    def credit_metrics(self) -> DataFrame:
        metrics = S.by_company(self.quarterly_metrics, self._tasks) if self.materialise else self.quarterly_metrics
        return self._keep("credit_metrics", X.credit_metrics(metrics, self.stage_companies, self.t))

    @cached_property
    def _fct_by_company(self) -> DataFrame:
        return S.by_company(self.credit_metrics, self._tasks) if self.materialise else self.credit_metrics

    @cached_property
    def recent_usable(self) -> DataFrame:
        return R.recent_usable(self._fct_by_company, self.t)

    @cached_property
    def ranking_inputs(self) -> DataFrame:
        """One row per company, written before scoring: the scoring passes read it several times."""
        inputs = R.ranking_inputs(
            self._fct_by_company, self.stage_filings, self.quarterly_metrics, self.t, self.credit_metrics, self.ranked_apart
        )
        return self._keep("ranking_inputs", inputs)

    @cached_property
    def stress_ranking(self) -> DataFrame:
        ranked = R.with_stress_scores(self.ranking_inputs, self.ranked_apart).select(*R.RANKING_COLUMNS)
        return self._keep("stress_ranking", ranked)


class MetricsModel(CreditModel):
    """The credit model for runs that want the credit metrics alone.

    Facts are shuffled and written with no more than metrics read of them, and
    all quarters of a company stay in its task until its metrics are complete.
    """

    @cached_property
    def _staged_by_company(self) -> DataFrame:
        figures = self._keep("metric_figures", S.metric_figures(self.facts, self._tasks))
        return S.named_figures(S.by_company(figures, self._tasks))

    @cached_property
    def discrete_quarters(self) -> DataFrame:
        return P.discrete_quarters(self.flow_facts, self.t)

    @cached_property
    def quarterly_metrics(self) -> DataFrame:
        return M.quarterly_metrics(self.balance_facts, self.discrete_quarters, self.t)

    @cached_property
    def credit_metrics(self) -> DataFrame:
        return self._keep("credit_metrics", X.credit_metrics(self.quarterly_metrics, self.stage_companies, self.t))
