"""What feature rows take from applications other than their own, kept so that
new applications get features on the same footing as earlier ones."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.encoding import OneHotModel, fit_one_hot
from riskframe.plans.application import ApplicationState, fit_application_state
from riskframe.plans.bureau import CreditState, fit_credit_state
from riskframe.plans.pos_cash import STATUS_COLUMNS
from riskframe.plans.previous import CATEGORY_COLUMNS


@dataclass
class FeatureState:
    """Codes and peer groups of applications, categories and cohorts of
    credits, the category values of earlier loans, and the features that the
    finished table keeps, in its order."""
    applications: ApplicationState
    credits: CreditState
    loan_categories: OneHotModel
    loan_statuses: OneHotModel
    features: list[str] = field(default_factory=list)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state to a new folder."""
        self.applications.codes.write.parquet(f"{path}/label_codes")
        self.applications.peers.write.parquet(f"{path}/peer_groups")
        self.credits.cohorts.write.parquet(f"{path}/credit_cohorts")
        names = {"credits": self.credits.categories.vocabulary, "loans": self.loan_categories.vocabulary,
                 "statuses": self.loan_statuses.vocabulary, "features": self.features}
        spark.createDataFrame([(json.dumps(names),)], "names string").coalesce(1).write.text(f"{path}/names")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        names = json.loads(spark.read.text(f"{path}/names").first()[0])
        read = lambda name: spark.read.parquet(f"{path}/{name}")
        return cls(ApplicationState(read("label_codes"), read("peer_groups")), CreditState(OneHotModel(names["credits"]), read("credit_cohorts")),
                   OneHotModel(names["loans"]), OneHotModel(names["statuses"]), names["features"])


def fit_feature_state(t: dict[str, DataFrame]) -> FeatureState:
    """The state of all rows in the raw tables ``t``, by name."""
    return FeatureState(fit_application_state(t["application_train"]), fit_credit_state(t["bureau"], t["bureau_balance"]),
                        fit_one_hot(t["previous_application"], CATEGORY_COLUMNS), fit_one_hot(t["pos_cash_balance"], STATUS_COLUMNS))
